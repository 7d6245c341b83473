"""Pack tokenised documents, in their order, into sequences of a fixed length.

The token stream may be cut at the ends of documents and sentences and, inside
very long sentences, at regular steps.  Among all ways to cut it into windows of
at most ``length`` tokens, dynamic programming takes the one with the least sum
of padding and of penalties for cut documents.  The best earlier cut within
reach of a position is the head of a queue that is kept in rising order of cost,
so each position is handled once.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Id that ends every document.
END_ID = 1

#: Cost, in tokens of padding, of a cut after a sentence and inside one.
SENTENCE_PENALTY, MID_SENTENCE_PENALTY = 8, 64

#: Sentences longer than this may also be cut at its multiples.
LONG_SENTENCE = 128


#: Texts that only the full tokenizer can read: the special token, and white space too long for the quick one.
UNUSUAL = re.compile(r"<\|endoftext\|>|\s{1000}")


class _Encoder:
    """A byte-level tokenizer; a quicker library reads usual texts, from the rank file beside the tokenizer file."""

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        with open(os.path.splitext(path)[0] + ".tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.quick = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        #: for every id, whether it ends a sentence
        self.ends = np.zeros(self.whole.get_vocab_size(), dtype=bool)
        for token, rank in ranks.items():
            self.ends[rank] = token[-1:] in b".!?\n"

    def ids(self, text: str) -> list[int]:
        if UNUSUAL.search(text):
            return self.whole.encode(text, add_special_tokens=False).ids
        return self.quick.encode_ordinary(text)


_encoder = lru_cache(maxsize=2)(_Encoder)


def cut_points(ids: np.ndarray, document_ends: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which the stream may be cut, with their penalties."""
    cuts = np.union1d(np.flatnonzero(ends[ids]) + 1, document_ends)
    starts = np.concatenate(([0], cuts[:-1]))
    inner = [np.arange(a + LONG_SENTENCE, b, LONG_SENTENCE) for a, b in zip(starts, cuts) if b - a > LONG_SENTENCE]
    points = np.concatenate([cuts, *inner])
    penalties = np.full(len(points), MID_SENTENCE_PENALTY)
    penalties[:len(cuts)] = np.where(np.isin(cuts, document_ends), 0, SENTENCE_PENALTY)
    order = np.argsort(points, kind="stable")
    return points[order], penalties[order]


def best_cuts(points: list[int], penalties: list[int], length: int) -> list[int]:
    """The cheapest cuts of a stream that ends at the last point, which is the last cut.

    Neighbouring points are at most ``length`` apart.  A cut's cost counts
    ``length`` for each window up to it, which is its padding plus its tokens.
    """
    points, costs, previous = [0, *points], [0], [0]
    queue = deque([0])
    for at in range(1, len(points)):
        while points[at] - points[queue[0]] > length:
            queue.popleft()
        best = queue[0]
        cost = costs[best] + length + penalties[at - 1]
        costs.append(cost)
        previous.append(best)
        while queue and costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(at)
    cuts, at = [], len(points) - 1
    while at:
        cuts.append(points[at])
        at = previous[at]
    return cuts[::-1]


class _Packer:
    """Packs one partition; only the tokens of the last, open window wait in memory."""

    def __init__(self, path: str, length: int, first_sequence: int, with_ids: bool):
        self.encoder = _encoder(path)
        self.length, self.sequence, self.with_ids = length, first_sequence, with_ids
        # of the documents in the open window: key, token ids left, ids already packed, all ids
        self.open: list[tuple[object, np.ndarray, int, int]] = []

    def add(self, keys: list, texts: list) -> list[tuple]:
        for key, text in zip(keys, texts):
            ids = np.array([*self.encoder.ids(text or ""), END_ID], dtype="<u4")
            self.open.append((key, ids, 0, len(ids)))
        return self.pack(last=False)

    def pack(self, last: bool) -> list[tuple]:
        if not self.open:
            return []
        stream = np.concatenate([ids for _, ids, _, _ in self.open])
        ends = np.cumsum([len(ids) for _, ids, _, _ in self.open])
        points, penalties = cut_points(stream, ends, self.encoder.ends)
        cuts = best_cuts(points.tolist(), penalties.tolist(), self.length)
        closed = cuts if last else cuts[:-1]
        pieces, at, doc, starts = [], 0, 0, [0, *ends.tolist()]
        for cut in closed:
            begin = at
            while at < cut:
                key, ids, before, total = self.open[doc]
                end = min(cut, starts[doc + 1])
                part = stream[at:end]
                content = part.tolist() if self.with_ids else zlib.crc32(part.tobytes())
                pieces.append((key, before + at - starts[doc], end - at, content, total, self.sequence, at - begin))
                at = end
                doc += at == starts[doc + 1]
            self.sequence += 1
        left = self.open[doc:]
        if left and at > starts[doc]:
            key, ids, before, total = left[0]
            left[0] = (key, ids[at - starts[doc]:], before + at - starts[doc], total)
        self.open = left
        return pieces


def pack_documents(
    docs: DataFrame, *, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text",
    length: int = 2048, with_ids: bool = True,
) -> DataFrame:
    """Pack every document into sequences of at most ``length`` tokens.

    ``vocabulary`` is the path of a byte-level tokenizer file with its rank file
    (``.tiktoken``) beside it, which all executors can read; by default
    ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR.
    Returns one row per piece of a document: ``doc_id``, ``start`` (ids of the
    document before it), ``length``, ``ids`` or, without ``with_ids``, their
    ``ids_crc32``, ``doc_tokens`` (with the end id), ``sequence_id`` and ``offset``
    in that sequence.  Each partition is packed in its own order, without a
    shuffle.  NULL and empty texts hold just the end id; repeated rows are packed
    one by one; an empty table gives no rows.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    key_type = dict(docs.dtypes)[id_col]
    content = ("ids array<int>", pa.list_(pa.int32())) if with_ids else ("ids_crc32 bigint", pa.int64())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(path, length, TaskContext.get().partitionId() << 33, with_ids)
        kind = None

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*pieces))
            types = [kind, pa.int64(), pa.int64(), content[1], pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "start", "length", content[0].split()[0], "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            kind = batch.column(0).type
            # a few hundred texts at a time bound the tokens in memory
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                if pieces := packer.add(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    yield rows(pieces)
        if pieces := packer.pack(last=True):
            yield rows(pieces)

    return docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("body")).mapInArrow(
        pack, f"doc_id {key_type}, start bigint, length bigint, {content[0]}, doc_tokens bigint, "
        "sequence_id bigint, offset bigint",
    )

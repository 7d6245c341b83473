"""Resampling, whitening and MinHash groups against brute force, on rows made up for these tests."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from mercato.llm.exact_eigen import largest_roots, polynomial_modulo
from mercato.llm.importance_resampling import features, resample
from mercato.llm.minhash_dedup import minhash_groups, shingle_set
from mercato.llm.radix_rank import radix_ranked
from mercato.llm.whitening import whiten
from mercato.llm.words import word_blocks

SCHEMA = "doc_id bigint, text string, n_words string, node string, bucket bigint, rank int"


def made_texts() -> list:
    """NULL, empty, blank, short, long and repeated texts, families of edited copies and ties."""
    rng = np.random.default_rng(5)
    vocabulary = ["".join(rng.choice(list("abcdeé"), 4)) for _ in range(400)]
    texts = [None, "", " \t\n", "one", "One", "one two", "ONE  two\n", "zzz! " * 30, "zzz! " * 30]
    texts.append(" ".join(rng.choice(vocabulary, 30_000)))
    for family in range(6):
        base = rng.choice(vocabulary, 60 + 40 * family)
        for copy in range(25):
            changed = base.copy()
            changed[rng.integers(0, len(base), copy % (3 + family))] = rng.choice(vocabulary)
            texts.append(" ".join(changed))
    return texts


@pytest.fixture(scope="module")
def rows():
    made = [(i * 7 % 1009, t, "x", "y", 1, None) for i, t in enumerate(made_texts())]
    return made + [made[12], (None, made[14][1], None, None, None, None), (None, "all alone here " * 9, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_blocks_hold_all_words():
    text = " a bb  ccc\t\ndddd eeeee".encode() * 5
    for size in (1, 3, 7, 1000):
        assert [w for block in word_blocks(text, size) for w in block] == text.split()


def test_runs_of_words_cross_blocks(monkeypatch):
    monkeypatch.setattr("mercato.llm.importance_resampling.word_blocks", lambda t: word_blocks(t, 2))
    found = Counter(run for _, runs in features(b"A b-c d", 3) for run in runs)
    assert found == Counter([b"a", b"b", b"c", b"d", b"a b", b"b c", b"c d", b"a b c", b"b c d"])


def test_radix_ranks_equal_sorting(spark):
    rng = np.random.default_rng(1)
    keys = [(int(a), int(b)) for a, b in zip(rng.integers(-3, 3, 500), rng.integers(-2**62, 2**62, 500))] + [(0, 5)] * 40
    found = radix_ranked(spark, spark.createDataFrame(keys, "a long, b long"), ["a", "b"]).orderBy("rank").collect()
    assert [r["rank"] for r in found] == list(range(1, 541))
    assert [(r.a, r.b) for r in found] == sorted(keys, key=lambda k: (k[0] % 2**64, k[1] % 2**64))


def test_resampling_equals_direct_computation(spark, docs, rows):
    target = ["abca bcda", None, "one one two", made_texts()[20]]
    size, word = 50, re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def buckets(text):
        return [zlib.crc32(w) % size for w in word.findall((text or "").encode().lower())]

    s, t = (Counter(b for text in texts for b in buckets(text)) for texts in ([r[1] for r in rows], target))
    gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + size) / ((s[b] + 1) * (t.total() + size)))) for b in range(size)]
    expected = []
    for row in rows:
        found = buckets(row[1])
        noise = int(hashlib.sha256(f"2024:{'' if row[0] is None else row[0]}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in found)
        expected.append((row[0], len(found), weight, weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2**32)))))
    enough = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    expected = Counter((*r, i + 1) for i, r in enumerate(enough[:len(enough) * 30 // 100])) + Counter(
        (*r, None) for r in enough[len(enough) * 30 // 100:] + [r for r in expected if r[1] < 20]
    )
    targets = spark.createDataFrame([(t,) for t in target], "text string")
    found = resample(spark, docs, targets, percent=30, buckets=size).select("id", "n_features", "weight", "score", "rank")
    assert Counter(map(tuple, found.collect())) == expected


def test_resampling_takes_text_ids(spark):
    docs = spark.createDataFrame([(f"d{i}", "same words " * 20) for i in range(30)] + [(None, "same words " * 20)], "doc_id string, text string")
    found = resample(spark, docs, docs, percent=100).orderBy("rank").collect()
    assert [(r.score, r.id) for r in found] == sorted(((r.score, r.id) for r in found), key=lambda r: (-r[0], r[1] is None, r[1]))


def test_minhash_groups_equal_all_pairs(spark, docs, rows):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return frozenset(zip(words, words[1:], words[2:])) if len(words) > 2 else frozenset([tuple(words)] if words else [])

    sets = [shingles(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    found = minhash_groups(spark, docs, shingle_words=3, percent=85, carry=("node",)).collect()
    assert Counter((r.id, r.n_shingles, r.component_id) for r in found) == Counter(
        (row[0], len(s), smallest[g]) for row, s, g in zip(rows, sets, group)
    )
    assert sum(r.first_row for r in found) == len(set(group))


def test_shingles_cross_blocks(monkeypatch):
    text = b"a b c d e f a b c"
    whole = shingle_set(text, 3)
    monkeypatch.setattr("mercato.llm.minhash_dedup.word_blocks", lambda t: word_blocks(t, 1))
    assert len(whole) == 6 and (shingle_set(text, 3) == whole).all()


def test_polynomial_and_repeated_roots():
    matrix = np.diag([9, 9, 5, 0]).tolist()
    coefficients = polynomial_modulo(matrix, 2**31 - 1)
    assert [int(c) if c < 2**30 else int(c) - 2**31 + 1 for c in coefficients] == [0, -405, 171, -23, 1]
    assert [round(r / 2**192, 9) for r in largest_roots([0, -405, 171, -23, 1], 4)] == [9, 9, 5]


def test_whitening_equals_direct_computation(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0.5]).tolist() + [[0.25] * 6] * 9 + [[3e5] + [1.0] * 5]
    odd = [None, [], [1.0], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("-inf")] * 6]
    table = spark.createDataFrame([(i or None, v, 1) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>, n int")
    found = {r.id: r for r in whiten(spark, table, components=4).collect()}
    steps = np.floor(np.array(vectors) * 1024).astype(np.int64)
    count, centred = len(steps), steps - steps.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / count)
    expected = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(found) == count
    for i, (row, want) in enumerate(zip(steps.tolist(), expected)):
        got = found[i or None]
        assert int(got.deviation) == sum((count * x - s) ** 2 for x, s in zip(row, steps.sum(0).tolist()))
        assert np.allclose(np.abs(got.whitened), np.abs(want), atol=1e-5)
        assert got.identity_error < 1e-9 and got.n == count


def test_empty_tables_and_vectors_without_variance(spark, docs):
    none = docs.where("false")
    assert resample(spark, none, none).count() == minhash_groups(spark, none).count() == 0
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whiten(spark, vectors).count() == whiten(spark, vectors.where("false")).count() == 0

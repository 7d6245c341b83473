"""Words of long texts, block by block."""

from __future__ import annotations

import re
from collections.abc import Iterator

BLOCK_BYTES = 1 << 20
_SPACE = re.compile(rb"\s")


def word_blocks(text: bytes, block_bytes: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """Words between ASCII white space, in lists that each cover about ``block_bytes`` of the text.

    No word is cut, and a very long text never becomes one list.
    """
    start = 0
    while start < len(text):
        gap = _SPACE.search(text, start + block_bytes)
        end = gap.end() if gap else len(text)
        yield text[start:end].split()
        start = end

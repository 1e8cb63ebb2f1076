"""Hashes of a text's word shingles, made in pieces so that a long text needs little memory."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import xxhash

SEED = 42
#: Bytes of a text that are cut into words at once.
WINDOW = 1 << 20
SPACE = re.compile(rb"[ \t-\r]")


def shingle_hashes(text: bytes | None, width: int, window: int = WINDOW) -> Iterator[np.ndarray]:
    """XXH64 hashes (seed 42) of the ``width``-word shingles of a UTF-8 text, repeats included.

    Words lie between ASCII white space, and A-Z are lower-cased. Fewer words make one shingle;
    a text without words, or null, has none.
    """
    text, at, left, whole = text or b"", 0, [], True
    while at < len(text):
        cut = SPACE.search(text, at + window)
        end = cut.start() if cut else len(text)
        words = left + text[at:end].lower().split()
        at = end
        if len(words) >= width:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
            yield np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64,
                              len(words) - width + 1)
            whole, words = False, words[len(words) - width + 1:]
        left = words
    if whole and left:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(left), SEED)], np.uint64)

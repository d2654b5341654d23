"""The words of one text in lists of bounded length, for work that looks at each word in Python."""

from __future__ import annotations

import re
from collections.abc import Iterator

BLOCK_BYTES = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def word_blocks(text: bytes, overlap: int = 0) -> Iterator[list[bytes]]:
    """Lists of consecutive words; each begins with the last ``overlap`` words of the one before.

    Every run of ``overlap + 1`` words stands in exactly one list. A text of fewer words gives no list.
    """
    start, words = 0, []
    while start < len(text):
        cut = _SPACE.search(text, start + BLOCK_BYTES)
        end = cut.start() if cut else len(text)
        words = words + text[start:end].split()
        if len(words) > overlap:
            yield words
            words = words[len(words) - overlap :]
        start = end

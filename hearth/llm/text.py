"""Words and texts as the corpus operators see them."""

from __future__ import annotations

import re

#: A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = re.compile(r"[^ \t-\r]+")


def byte_words(text: str | None, lower: bool = False) -> list[bytes]:
    """The words of `text` as UTF-8, with A-Z in lower case if asked; none for null."""
    encoded = (text or "").encode("utf-8")
    return (encoded.lower() if lower else encoded).split()


def fresh(taken: list[str], name: str) -> str:
    """`name`, lengthened until no column in `taken` has it (names compare without case)."""
    used = {c.lower() for c in taken}
    while name.lower() in used:
        name += "_"
    return name

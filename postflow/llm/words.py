"""How texts become words, as UTF-8 bytes, for the operators that compare wording.

Only the letters A-Z are lower-cased. All functions take a NULL text as an empty one.
"""

from __future__ import annotations

import re

_SPACED = bytes(
    ord(" ") if not (chr(b).isalnum() or b >= 0x80) else (b + 32 if 65 <= b <= 90 else b) for b in range(256)
)
"""Each byte in lower case, or a space where it is neither a digit, a letter nor part of a non-ASCII character."""


def as_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def spaced_words(text: str | None) -> list[bytes]:
    """Words as they stand between white space (space, tab, line feed, vertical tab, form feed, carriage return)."""
    return as_bytes(text).lower().split()


def plain_words(text: str | None) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters; everything else separates them."""
    return as_bytes(text).translate(_SPACED).split()


def word_places(text: str | None) -> list[tuple[int, int]]:
    """Where each of the :func:`plain_words` begins and ends in the text's bytes."""
    return [m.span() for m in re.finditer(rb"[^ ]+", as_bytes(text).translate(_SPACED))]

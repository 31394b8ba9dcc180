"""Cut texts into the pieces that BPE vocabularies encode one by one."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import regex

#: Letters and numbers up to U+02AF; texts made of these alone take the faster pattern module.
_LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ʯ"
_NUMBERS = "0-9²³¹¼-¾"
_OTHER = re.compile("[^\x00-\x1b\x20-ʯ]")
_SPACED = (" ?[{L}]+|'(?:[stmd]|re|ve|ll)| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+")
_BARE = "'(?:[stmd]|re|ve|ll)|[{L}]+|[{N}]|[^{S}{L}{N}]+"


@lru_cache(maxsize=1)
def _unassigned() -> re.Pattern:
    """Characters without a class in Python's Unicode tables; other tables may class them."""
    free = [unicodedata.category(chr(c)) == "Cn" for c in range(sys.maxunicode + 1)] + [False]
    edges = [c for c in range(len(free)) if free[c] != (c > 0 and free[c - 1])]
    return re.compile("[" + "".join(f"{chr(a)}-{chr(b - 1)}" for a, b in zip(edges[::2], edges[1::2], strict=True)) + "]")


def is_unsettled(text: str) -> bool:
    """Whether Unicode versions may disagree on how to cut or lower-case ``text``."""
    return bool(_OTHER.search(text) and _unassigned().search(text))


def splitter(keep_spaces: bool) -> Callable[[str], list[str]]:
    """Pieces of a text: letters, numbers, other signs and English contractions.

    With ``keep_spaces`` a piece takes the space before it and white space is
    kept, as byte-level vocabularies expect; otherwise white space is dropped
    and every numeral stands alone.
    """
    pattern = _SPACED if keep_spaces else _BARE
    latin = re.compile(pattern.replace("{L}", _LETTERS).replace("{N}", _NUMBERS).replace("{S}", r"\s"))
    any_script = regex.compile(pattern.replace("{L}", r"\p{L}").replace("{N}", r"\p{N}").replace("{S}", r"\p{White_Space}"))

    def split(text: str) -> list[str]:
        return (any_script if _OTHER.search(text) else latin).findall(text)

    return split

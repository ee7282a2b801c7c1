"""Cutting texts into chunks that a byte-level tokenizer never merges across.

The split pattern of byte-level tokenizers starts a new match at every space
that is followed by a visible character. So texts can be cut there with plain
string methods, and each distinct chunk is tokenized once and remembered, which
is far cheaper than running the pattern over every text.
"""

from __future__ import annotations

import re

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""The pattern published with the rank files; each match is encoded separately."""

_SPACE_BEFORE_SPACE = re.compile(r" (?=\s|$)").search
_CUT = re.compile(r" (?=\S)").split


def chunks(text: str) -> tuple[str, list[str]]:
    """The first chunk as it is, and the others without the space that each begins with."""
    first, *rest = _CUT(text) if _SPACE_BEFORE_SPACE(text) else text.split(" ")
    return first, rest

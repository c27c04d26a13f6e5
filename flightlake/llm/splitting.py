"""Pre-tokenization with the standard byte-level BPE pattern, matching tiktoken exactly.

Character classes depend on the Unicode version a regex engine supports. Rank files are built for
tiktoken's engine, so its classification of each character is computed once and cached. Characters
that the ``regex`` package classifies differently are replaced with a placeholder of the correct
class before matching.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping
from functools import cache
from itertools import chain

import regex
from tiktoken import Encoding

# Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A placeholder for each character class, chosen so that it is not a literal in the pattern.
_PLAIN_MEMBERS = {r"\p{L}": "x", r"\p{N}": "0", r"\s": "\t"}
_OTHER_CLASS_PLACEHOLDER = "!"

_SURROGATES = range(0xD800, 0xE000)
_PATTERN = regex.compile(SPLIT_PATTERN)


@cache
def stand_ins() -> dict[int, str]:
    """Map code points the two engines classify differently to placeholders of tiktoken's class."""
    code_points = chain(
        range(_SURROGATES.start), range(_SURROGATES.stop, sys.maxunicode + 1)
    )
    all_chars = "".join(map(chr, code_points))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    removed, added = {}, {}
    for char_class, placeholder in _PLAIN_MEMBERS.items():
        # Without merges, the token ids are the raw bytes of the matched text.
        encoding = Encoding(
            char_class,
            pat_str=char_class,
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        tiktoken_chars = set(bytes(encoding.encode_ordinary(all_chars)).decode())
        regex_chars = set(regex.findall(char_class, all_chars))
        removed |= dict.fromkeys(
            map(ord, regex_chars - tiktoken_chars), _OTHER_CLASS_PLACEHOLDER
        )
        added |= dict.fromkeys(map(ord, tiktoken_chars - regex_chars), placeholder)
    return removed | added


def split_text(text: str, replacements: Mapping[int, str]) -> list[str]:
    """Split text losslessly into pattern matches, using ``replacements`` from ``stand_ins``."""
    translated = text if text.isascii() else text.translate(replacements)
    if translated == text:
        return _PATTERN.findall(text)
    return [
        text[match.start() : match.end()] for match in _PATTERN.finditer(translated)
    ]

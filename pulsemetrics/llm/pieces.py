"""Splitting of text into the pre-tokens of byte-level BPE, and the bytes' characters.

Pre-tokens are words with the space before them, numbers, runs of signs and white space.
"""

from __future__ import annotations

import functools
import re
import unicodedata

from tokenizers import pre_tokenizers

#: Below this code point the pattern with spelled-out classes holds; it covers Latin scripts.
LATIN_END = 0x250


@functools.cache
def _latin() -> tuple[re.Pattern, re.Pattern]:
    kinds = {"L": "", "N": ""}
    for code in range(LATIN_END):
        kind = unicodedata.category(chr(code))[0]
        if kind in kinds:
            kinds[kind] += re.escape(chr(code))
    letter, number, space = kinds["L"], kinds["N"], r"\t-\r \x85\xa0"
    pattern = (
        rf" ?[{letter}]++|'(?:[stmd]|re|ve|ll)| ?[{number}]++| ?[^{space}{letter}{number}]++"
        rf"|[{space}]+(?![^{space}])|[{space}]+"
    )
    return re.compile(pattern), re.compile(rf"[^\x00-{chr(LATIN_END - 1)}]")


@functools.cache
def _any_script() -> pre_tokenizers.ByteLevel:
    return pre_tokenizers.ByteLevel(add_prefix_space=False)


def split_pieces(text: str) -> list[str]:
    """The pre-tokens of ``text``, in order; joined they give the text again."""
    pattern, beyond = _latin()
    if beyond.search(text) is None:
        return pattern.findall(text)
    return [text[a:b] for _, (a, b) in _any_script().pre_tokenize_str(text)]


@functools.cache
def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies.

    Bytes that are visible Latin-1 characters stand for themselves, the others for the
    characters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return {byte: chr(byte if byte in visible else next(hidden)) for byte in range(0x100)}


def as_characters(data: bytes) -> str:
    """Bytes written with one character each."""
    return data.decode("latin-1").translate(byte_characters())

"""Vectorised tokenisation of text batches into case-folded 64-bit token hashes."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import numpy as np

from tastebridge.llm.texts import decode_utf8

_GAP, _LETTER, _SOLO = range(3)
# Kana and CJK ideographs, which are written without spaces.
_UNSPACED_SCRIPTS = (
    range(0x3040, 0x3100),
    range(0x3400, 0xA000),
    range(0x20000, 0x32400),
)

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_tokens(
    batch: Sequence[bytes], punctuation: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes of all texts, and the token count of each text.

    A token is a run of letters, digits and combining marks, or one character of a script without spaces. With
    ``punctuation``, each punctuation mark or symbol is also a token.
    """
    texts = [decode_utf8(raw) for raw in batch]
    code_points = np.frombuffer(
        "\n".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    alphabet = np.flatnonzero(np.bincount(code_points))
    class_lookup = np.zeros(alphabet[-1] + 1, np.uint8)
    hash_lookup = np.zeros(alphabet[-1] + 1, np.uint64)
    class_lookup[alphabet] = [
        _classify_character(chr(code), punctuation) for code in alphabet
    ]
    hash_lookup[alphabet] = mix64(
        np.array([ord(chr(code).casefold()[0]) + 1 for code in alphabet], np.uint64)
    )
    hash_lookup[class_lookup == _GAP] = 0

    classes = class_lookup[code_points]
    starts = (
        np.flatnonzero(
            (classes[1:] == _SOLO)
            | ((classes[1:] == _LETTER) & (classes[:-1] != _LETTER))
        )
        + 1
    )
    # Compute a polynomial hash over the whole batch, then divide out each token's offset so position has no effect.
    sums = np.add.reduceat(
        hash_lookup[code_points] * _powers(_BASE, len(code_points)), starts
    )
    hashes = mix64(sums * _powers(_INVERSE_BASE, len(code_points))[starts])
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def _classify_character(character: str, punctuation: bool) -> int:
    category = unicodedata.category(character)[0]
    if category in "LNM":
        return (
            _SOLO
            if any(ord(character) in script for script in _UNSPACED_SCRIPTS)
            else _LETTER
        )
    return _SOLO if punctuation and category in "PS" else _GAP


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))

"""Load byte-level BPE vocabularies from rank files and derive their merge rules."""

from __future__ import annotations

import base64
import math
import os
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

# Pre-tokenisation regex of the public 50k vocabularies: contractions, then letter, digit, symbol or whitespace runs.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary. ``pieces`` holds token bytes by id. Ids are also merge ranks: lower ids merge first."""

    pieces: tuple[bytes, ...]
    split_pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if len(self.ranks) < len(self.pieces) or not all(
            bytes([value]) in self.ranks for value in range(256)
        ):
            raise ValueError(
                "a vocabulary must hold all 256 single bytes, and no piece twice"
            )

    @classmethod
    def read(
        cls,
        filename: str,
        directory: str | None = None,
        split_pattern: str = SPLIT_PATTERN,
    ) -> Vocabulary:
        """Read a ``.tiktoken`` file with one base64 piece and its rank per line. Executors do not need the file.

        ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable.
        """
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], filename)
            .read_bytes()
            .splitlines()
        )
        pieces = {
            int(rank): base64.b64decode(piece)
            for piece, rank in map(bytes.split, filter(None, lines))
        }
        if set(pieces) != set(range(len(pieces))):
            raise ValueError(f"the ranks in {filename} do not run from 0 without gaps")
        return cls(tuple(pieces[rank] for rank in range(len(pieces))), split_pattern)

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        return {piece: rank for rank, piece in enumerate(self.pieces)}

    @cached_property
    def merges(self) -> dict[tuple[int, int], int]:
        """A mapping from each mergeable pair of ids to its rank.

        No merge crosses a piece's boundaries while it is being built, so it always results from the same pair.
        """
        splits = ((self._halves(piece), rank) for piece, rank in self.ranks.items())
        return {
            tuple(map(self.ranks.get, parts)): rank
            for parts, rank in splits
            if len(parts) == 2
        }

    @property
    def whole_words(self) -> dict[bytes, int]:
        """The multi-byte pieces that no merge produces. They only encode words that match them exactly."""
        merged_ids = set(self.merges.values())
        return {
            piece: rank
            for piece, rank in self.ranks.items()
            if len(piece) > 1 and rank not in merged_ids
        }

    @property
    def overtaken(self) -> list[int]:
        """The merged ids that are inputs to a merge with a lower id, so they can enable a higher-priority merge."""
        out_of_order_ids = {
            piece_id
            for pair, rank in self.merges.items()
            for piece_id in pair
            if piece_id > rank
        }
        return sorted(
            piece_id for piece_id in out_of_order_ids if len(self.pieces[piece_id]) > 1
        )

    def _halves(self, piece: bytes) -> list[bytes]:
        """Apply BPE merges to the bytes of a piece until two parts remain or no merge applies."""
        parts = [piece[index : index + 1] for index in range(len(piece))]
        while len(parts) > 2:
            ranks = [
                self.ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            index = ranks.index(min(ranks))
            if ranks[index] == math.inf:
                break
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts

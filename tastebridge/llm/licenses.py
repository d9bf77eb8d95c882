"""Detect licenses using templates compiled into word-level automata, and find plain mentions of license names.

A template matches when all its mandatory words appear exactly and in order; only optional and replaceable regions
may vary. See :mod:`tastebridge.llm.license_templates` for the template syntax.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame

from tastebridge.llm.license_tags import find_license_tags
from tastebridge.llm.license_templates import TEMPLATES
from tastebridge.llm.texts import map_texts

MENTIONS = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_ANY_WORD = b""
_START_STATE = 0
_MARKUP = re.compile(r"(\[\[|\]\]|<<.*?>>)", re.S)
_REPLACEABLE = re.compile(r"<<\w+:(\d+)-(\d+|\*)>>")
# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()
_SCAN_SCHEMA = """struct<
    n_words: long,
    mentions: array<struct<start: long, label: string>>,
    matches: array<struct<start: long, end: long, label: string, literal_share: double>>
>"""


def tokenize_license_text(text: bytes) -> list[bytes]:
    """Split text into runs of ASCII alphanumeric and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


class Automaton:
    """A Glushkov (position) automaton with one state per template word or wildcard and no epsilon transitions."""

    def __init__(self, template: str):
        self._moves: list[dict[bytes, list[int]]] = [defaultdict(list)]
        self.mandatory: list[bytes] = []
        states, optional_stack = {_START_STATE}, []
        for part in _MARKUP.split(template):
            if part == "[[":
                optional_stack.append(states)
            elif part == "]]":
                if not optional_stack:
                    raise ValueError(
                        "the template closes an optional region that it never opened"
                    )
                states = states | optional_stack.pop()
            elif bounds := _REPLACEABLE.fullmatch(part):
                states = self._append_any(
                    states, int(bounds[1]), None if bounds[2] == "*" else int(bounds[2])
                )
            else:
                alternatives = [
                    tokenize_license_text(phrase.encode())
                    for phrase in (part.split("|") if part[:2] == "<<" else [part])
                ]
                states = set().union(
                    *(self._append(states, alternative) for alternative in alternatives)
                )
                if len(alternatives) == 1 and alternatives[0] and not optional_stack:
                    self.mandatory.append(_join_with_padding(alternatives[0]))
        if optional_stack or not self.mandatory:
            raise ValueError(
                "a template needs mandatory wording, and must close its optional regions"
            )
        self.mandatory.sort(key=len, reverse=True)
        self._accepting = states

    @property
    def keyword(self) -> bytes:
        """The longest mandatory word, used as a prefilter to skip texts that cannot match."""
        return max(b"".join(self.mandatory).split(), key=len)

    def _append(self, states: set[int], words: Sequence[bytes]) -> set[int]:
        for word in words:
            for state in states:
                self._moves[state][word].append(len(self._moves))
            states = {len(self._moves)}
            self._moves.append(defaultdict(list))
        return states

    def _append_any(
        self, states: set[int], min_words: int, max_words: int | None
    ) -> set[int]:
        """Append wildcard states matching ``min_words`` to ``max_words`` words and return the end states.

        If ``max_words`` is None, the last state has a self-loop. The start state needs no transition to that loop,
        since a match can begin at any word.
        """
        end_states = last_states = self._append(states, [_ANY_WORD] * min_words)
        if max_words is None:
            (loop_state,) = self._append(last_states - {_START_STATE}, [_ANY_WORD])
            self._moves[loop_state][_ANY_WORD].append(loop_state)
            return end_states | {loop_state}
        for _ in range(min_words, max_words):
            last_states = self._append(last_states, [_ANY_WORD])
            end_states = end_states | last_states
        return end_states

    def matches(self, words: Sequence[bytes]) -> list[tuple[int, int, int]]:
        """Return ``(start, end, wildcard_count)`` for each match not contained in another. ``end`` is exclusive.

        All candidates advance in one pass. Only the earliest is kept per state, so runtime is linear in the word count.
        """
        spans, active_states = [], {}
        for position, word in enumerate(words):
            active_states[_START_STATE] = (position, 0)
            next_states = {}
            for state, (start, wildcard_count) in active_states.items():
                for symbol, candidate in (
                    (word, (start, wildcard_count)),
                    (_ANY_WORD, (start, wildcard_count + 1)),
                ):
                    for next_state in self._moves[state].get(symbol, ()):
                        next_states[next_state] = min(
                            candidate, next_states.get(next_state, candidate)
                        )
            active_states = next_states
            if accepting_states := self._accepting.intersection(active_states):
                start, wildcard_count = min(
                    active_states[state] for state in accepting_states
                )
                while spans and spans[-1][0] >= start:
                    spans.pop()
                spans.append((start, position + 1, wildcard_count))
        return spans


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    mentions: Mapping[str, str] = MENTIONS,
) -> DataFrame:
    """Scan the full text of each ``doc_id, text`` row and return ``doc_id, n_words, mentions, matches``.

    ``mentions`` lists the ``start`` (zero-based word offset) and ``label`` of every occurrence of the given phrases.
    ``matches`` lists template and SPDX tag matches with ``start``, ``end``, ``label`` and ``literal_share``, the
    fraction of words matched literally rather than by wildcards. Both arrays are sorted by position and are empty for
    null or empty text. Rows are processed independently with no shuffle, so duplicates and rows with a null id are
    preserved and empty input produces empty output.
    """
    automata_by_keyword = defaultdict(list)
    for label, template in templates:
        automaton = Automaton(template)
        automata_by_keyword[automaton.keyword].append((label, automaton))
    phrases = [
        (_join_with_padding(tokenize_license_text(phrase.encode())), label)
        for phrase, label in mentions.items()
    ]

    def scan_text(text: bytes) -> tuple:
        words = tokenize_license_text(text)
        padded_text = _join_with_padding(words)
        mention_matches = [
            (start, label)
            for phrase, label in phrases
            for start in _places(phrase, padded_text)
        ]
        template_matches = [
            (start, end, label, 1 - wildcard_count / (end - start))
            for keyword in automata_by_keyword.keys() & words
            for label, automaton in automata_by_keyword[keyword]
            if all(
                required_phrase in padded_text
                for required_phrase in automaton.mandatory
            )
            for start, end, wildcard_count in automaton.matches(words)
        ]
        return (
            len(words),
            sorted(mention_matches),
            sorted([*template_matches, *_find_tag_matches(text)]),
        )

    return docs.select(
        "doc_id", map_texts(scan_text, "text", _SCAN_SCHEMA).alias("scan")
    ).select("doc_id", "scan.*")


def _find_tag_matches(text: bytes) -> Iterator[tuple[int, int, str, float]]:
    """Yield SPDX tags in the same format as template matches, converting byte offsets to word offsets."""
    word_offset = prev_byte_offset = 0
    for start, end, label in find_license_tags(text):
        word_offset = (
            word_offset
            + len(tokenize_license_text(text[prev_byte_offset : start + 1]))
            - 1
        )
        prev_byte_offset = start
        yield word_offset, word_offset + len(
            tokenize_license_text(text[start:end])
        ), label, 1.0


def _join_with_padding(words: Sequence[bytes]) -> bytes:
    return b" ".join([b"", *words, b""])


def _places(phrase: bytes, padded_text: bytes) -> Iterator[int]:
    """Yield the starting word offset of each occurrence of ``phrase``, including overlapping ones."""
    word_offset = prev_byte_offset = 0
    byte_offset = padded_text.find(phrase)
    while byte_offset >= 0:
        word_offset = word_offset + padded_text.count(
            b" ", prev_byte_offset, byte_offset
        )
        prev_byte_offset = byte_offset
        yield word_offset
        byte_offset = padded_text.find(phrase, byte_offset + 1)

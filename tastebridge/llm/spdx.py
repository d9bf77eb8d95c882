"""Build license scanner templates from the SPDX License List, which covers several hundred licenses."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from tastebridge.llm.licenses import tokenize_license_text
from tastebridge.sources.filesystem import Folder

_FILE_SUFFIX = ".template.txt"
_RULE = re.compile(
    r'(<<beginOptional.*?>>|<<endOptional>>|<<var;.*?;\s*match=".*?"\s*>>)', re.S
)
_VARIABLE = re.compile(
    r'<<var;.*?original="(?P<original>.*?)";\s*match="(?P<pattern>.*)"\s*>>', re.S
)
_LITERAL_ALTERNATIVES = re.compile(r"[\w\s,'|-]+")
_BOUNDED_WILDCARD = re.compile(r"\.\{\d+,(\d{1,2})\}")


def read_spdx_templates(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """``(label, template)`` for each ``<identifier>.template.txt`` in a folder, as ``scan_licenses`` takes them."""
    folder = Folder(spark, path)
    return [
        (
            name.removesuffix(_FILE_SUFFIX).lower(),
            from_spdx_markup(folder.read_text(name)),
        )
        for name in sorted(folder.names())
        if name.endswith(_FILE_SUFFIX)
    ]


def from_spdx_markup(template: str) -> str:
    """Convert SPDX ``beginOptional``, ``endOptional`` and ``var`` rules to the scanner's template syntax.

    A variable whose pattern lists only literals becomes an alternation. The word-level automaton cannot evaluate
    character-level patterns, so all others become word wildcards: bounded if the pattern is a short bounded wildcard,
    and unbounded otherwise.
    """

    def convert_part(part: str) -> str:
        if part.startswith("<<beginOptional"):
            return "[["
        if part == "<<endOptional>>":
            return "]]"
        if variable := _VARIABLE.fullmatch(part):
            return _convert_variable(variable["original"], variable["pattern"])
        return _normalize_literal(part)

    return " ".join(filter(None, map(convert_part, _RULE.split(template))))


def _convert_variable(original: str, pattern: str) -> str:
    inner_pattern = pattern.removeprefix("(").removesuffix(")")
    if _LITERAL_ALTERNATIVES.fullmatch(inner_pattern):
        alternatives = dict.fromkeys(
            map(_normalize_literal, [original, *inner_pattern.split("|")])
        )
        return f"<<{'|'.join(alternatives)}>>"
    bounded_match = _BOUNDED_WILDCARD.fullmatch(pattern)
    return (
        f"<<variable:0-{(int(bounded_match[1]) + 1) // 2 if bounded_match else '*'}>>"
    )


def _normalize_literal(wording: str) -> str:
    """Keep only word tokens, so that brackets in the license text are not parsed as markup."""
    return b" ".join(tokenize_license_text(wording.encode())).decode()

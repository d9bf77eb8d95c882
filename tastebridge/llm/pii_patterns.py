"""Regex patterns for standard PII formats and minimal validation checks for each kind of PII span."""

from __future__ import annotations

import ipaddress
import re

from tastebridge.llm.tagger import Span

BASE_KINDS = ("email", "ip", "card", "phone")

# Each pattern runs in linear time. The first two consume non-matching runs to avoid rescanning them, so a match only
# counts if its capture group matched.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?"),
    "card": re.compile(r"[0-9]((?:[ -]?[0-9])++)"),
    "phone": re.compile(r"\+([0-9][ ().0-9-]+[0-9])"),
}
_PREFILTER_CHARS = {
    "email": "@",
    "ip": "0123456789",
    "card": "0123456789",
    "phone": "+",
}

_NUMBER_KINDS = ("ip", "card", "phone")
_GROUPED_NUMBER = re.compile(r"[(+]?[0-9]{2,}+(?:[ ().-]++[0-9]{2,}+){2,}+")
_NON_DIGIT = re.compile(r"[^0-9]")
_EMAIL_LIKE = re.compile(
    r"(?:@|[\[(]at[\])]| AT ).{1,255}(?:\.|[\[(]dot[\])]| DOT ) ?[^\W\d_]{2,}$"
)
_WORDS_BEFORE_EMAIL = re.compile(
    r"(?:[^\W\d_]++ (?!@|[\[(](?:at|dot)[\])]|AT |DOT ))*+"
)
_KEY_LIKE = re.compile(r"(?=\S*[0-9])(?=\S*[A-Za-z])\S{12,}|AKIA[A-Z]{16}")

# Common false positives for secrets: MD5, SHA-1 and SHA-256 digests, UUIDs, and identifiers made of words and numbers.
_DIGEST = re.compile(r"[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}", re.IGNORECASE)
_UUID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.IGNORECASE)
_IDENTIFIER = re.compile(
    r"(?:[A-Z]{0,5}+[a-z]{2,}+(?:[0-9]{1,4}+(?![a-z]))?+[_.-]?+)++"
)
_SECRET_KEYWORDS = re.compile(
    r"key|token|secret|passw|pwd|auth(?!or\b)|bearer|credential", re.IGNORECASE
)
_DIGEST_KEYWORDS = re.compile(
    r"commit|sha-?[0-9]|md5|hash|checksum|digest|etag", re.IGNORECASE
)
_CONTEXT_CHARS = 36


def base_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation, ordered by kind, then start."""
    return [
        Span(kind, *match.span())
        for kind in BASE_KINDS
        if any(character in text for character in _PREFILTER_CHARS[kind])
        for match in _PATTERNS[kind].finditer(text)
        if match[1] and (kind == "email" or is_plausible(kind, match[0]))
    ]


def is_plausible(kind: str, value: str) -> bool:
    """Return whether ``value`` passes the format check for ``kind``. Kinds without one, such as names, always pass."""
    digits = _NON_DIGIT.sub("", value)
    if kind == "email":
        return bool(_EMAIL_LIKE.search(value, 1))
    if kind == "ip":
        return _is_ipv4_address(value.replace("[.]", "."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
    if kind == "phone":
        return 9 <= len(digits) <= 15
    return kind != "secret" or bool(_KEY_LIKE.fullmatch(value))


def strip_leading_context(kind: str, value: str) -> str:
    """Strip leading whitespace. For emails, which can contain spaces when obfuscated, also strip preceding words."""
    value = value.lstrip()
    return value[_WORDS_BEFORE_EMAIL.match(value).end() :] if kind == "email" else value


def resolve_kind(kind: str, value: str) -> str | None:
    """Return the first plausible kind for ``value``, starting with the predicted ``kind``, or None.

    The tagger cannot count digits, so grouped numbers fall back to the other numeric kinds.
    """
    fallback_kinds = (
        _NUMBER_KINDS
        if kind in _NUMBER_KINDS and _GROUPED_NUMBER.fullmatch(value)
        else ()
    )
    return next(
        (
            candidate
            for candidate in (kind, *fallback_kinds)
            if is_plausible(candidate, value)
        ),
        None,
    )


def is_false_positive(text: str, span: Span) -> bool:
    """Return whether a span is a digest, part of a UUID or a code identifier, with no secret keyword before it.

    A quoted digest may be a key regardless of the variable name, so it is a false positive only after a digest keyword.
    """
    prefix = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    value = text[span.start : span.end]
    if span.kind not in ("secret", *_NUMBER_KINDS) or _SECRET_KEYWORDS.search(prefix):
        return False
    if _DIGEST.fullmatch(value):
        return not prefix.endswith(("'", '"')) or bool(_DIGEST_KEYWORDS.search(prefix))
    nearby_uuids = _UUID.finditer(
        text, span.start - len(prefix), span.end + _CONTEXT_CHARS
    )
    in_uuid = any(
        uuid.start() <= span.start and span.end <= uuid.end() for uuid in nearby_uuids
    )
    return in_uuid or bool(_IDENTIFIER.fullmatch(value))


def luhn_sum(digits: str) -> int:
    return sum(
        sum(divmod(int(digit) * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(digits))
    )


def _is_ipv4_address(value: str) -> bool:
    if ":" in value:
        try:
            return bool(ipaddress.IPv6Address(value))
        except ValueError:
            return False
    octets = [re.fullmatch(r"0*([0-9]{1,3})", part) for part in value.split(".")]
    return len(octets) == 4 and all(octet and int(octet[1]) <= 255 for octet in octets)

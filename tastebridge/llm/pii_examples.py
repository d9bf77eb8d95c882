"""Generate labelled training data by inserting synthetic PII and hard negatives into real passages."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from tastebridge.llm.pii_patterns import base_spans, luhn_sum
from tastebridge.llm.tagger import Example, Span

# Template syntax: ``{9:4}`` is four characters from alphabet "9", and ``{a:3-8}`` is three to eight from alphabet "a".
_ALPHABETS = {
    "9": string.digits,
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase + "234567",
    "x": string.digits + "abcdef",
    "X": string.digits + "ABCDEF",
    "C": string.ascii_uppercase,
    "w": string.ascii_letters + string.digits,
}
_VALUE_TEMPLATES = {
    "email": (
        "{a:3-9}@{a:3-8}.{a:2-3}",
        "{a:2-8}.{9:1-3}@{a:4-6}{9:1}.{a:5-7}.com",
        "{a:2-7}.{a:3-8}@{a:3-8}.org",
        "{a:3-9} [at] {a:3-8} [dot] {a:2-3}",
        "{a:3-9}(at){a:3-8}.{a:2-3}",
        "{a:3-9}[at]{a:3-8}[dot]com",
        "{a:3-9} @ {a:3-8}.com",
        "{a:2-9} AT {a:3-8} DOT {a:2-3}",
        "{a:2-6}.{a:2-6} AT {a:3-8} DOT com",
    ),
    "ip": (
        "1{9:1-2}.{9:1-2}.1{9:0-2}.{9:1-2}",
        "{9:1-2}.1{9:2}.{9:1-2}.1{9:2}",
        "1{9:1-2}[.]{9:1-2}[.]1{9:0-2}[.]{9:1-2}",
        "2{9:3}:{x:3-4}:{x:4}:{x:1-4}:{x:4}:{x:2-4}:{x:4}:{x:4}",
        "2{9:3}:{x:3-4}::{x:4}:{x:1-4}",
    ),
    "card": (
        "{9:16}",
        "{9:4} {9:4} {9:4} {9:4}",
        "{9:4}-{9:4}-{9:4}-{9:4}",
        "{9:4}.{9:4}.{9:4}.{9:4}",
    ),
    "phone": (
        "+1 ({9:3}) {9:3}-{9:4}",
        "+{9:2} {9:2-3} {9:3-4} {9:4}",
        "({9:3}) {9:3}-{9:4}",
        "{9:3}-{9:3}-{9:4}",
        "{9:3}.{9:3}.{9:4}",
        "0{9:2-3}/{9:7}",
        "0{9:1} {9:2} {9:2} {9:2} {9:2}",
        "0{9:1-3} {9:3-4} {9:4}",
        "0{9:2-4}-{9:3-4}-{9:3-4}",
    ),
    "secret": (
        "{x:18-40}",
        "{x:32-40}",
        "{X:32-40}",
        "AKIA{A:16}",
        "{w:20-36}",
        "{a:2-3}_{w:20-32}",
    ),
}
# Full hash digests are excluded: they have the same format as secret keys and would train the tagger to miss those.
_HARD_NEGATIVE_TEMPLATES = (
    "{9:1-6}",
    "20{9:2}-0{9:1}-1{9:1}",
    "{9:2}/{9:2}/19{9:2}",
    "{9:1-2}:{9:2}",
    "{9:1-3},{9:3},{9:3}",
    "${9:1-4}.{9:2}",
    "version {9:1}.{9:1-2}",
    "v{9:1}.{9:1-2}.{9:1}",
    "({9:4})",
    "{9:2-4}-{9:2-4}",
    "@{a:4-9}",
    "www.{a:4-9}.com/{a:2-6}",
    "{a:3-8}={9:1-3}",
    "[{a:2-6}]",
    "commit {x:7-12}",
    "{x:8}-{x:4}-4{x:3}-{x:4}-{x:12}",
    "{C:1}{a:3-6}{9:1-3}{C:1}{a:3-7}{C:1}{a:3-7}{9:0-1}",
    "{a:3-6}_{a:3-7}{9:1-2}_{a:3-8}",
    "{C:2-7} AT {C:3-7}",
    "{9:3-4}x{9:3-4}",
)
_SECRET_CONTEXTS = (
    ("", ""),
    ('token = "', '"'),
    ("password=", ""),
    ("api_key: ", ""),
    ("secret='", "'"),
)
_PLACEHOLDER = re.compile(r"\{(.):(\d+)(?:-(\d+))?\}")
_FALLBACK_PASSAGE = (
    "Please write to us if anything is unclear. We answer most questions within a day."
)


def generate_synthetic_examples(
    passages: Sequence[str], num_examples: int, seed: int = 0
) -> list[Example]:
    """Generate ``num_examples`` short texts that alternate passage excerpts with synthetic values.

    Passages that already contain PII are skipped, because it would be left unlabelled.
    """
    rng = random.Random(seed)
    tokenized_passages = [
        passage.split(" ")
        for passage in [*passages, _FALLBACK_PASSAGE]
        if passage and not base_spans(passage)
    ]
    examples = []
    for _ in range(num_examples):
        text, spans = "", []
        for _ in range(4):
            words = rng.choice(tokenized_passages)
            start = rng.randrange(len(words))
            text += "".join(
                word + " "
                for word in words[start : start + rng.choice((0, 2, 4, 6, 12))]
            )
            kind = rng.choice([*_VALUE_TEMPLATES, None, None, None])
            prefix, suffix = (
                rng.choice(_SECRET_CONTEXTS) if kind == "secret" else ("", "")
            )
            value = generate_synthetic_value(kind, rng)
            if kind:
                spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
            text += (
                prefix
                + value
                + suffix
                + rng.choice((" ", " ", " ", " ", ", ", ". ", "\n", "! ", " | "))
            )
        examples.append(Example(text.rstrip(), spans))
    return examples


def generate_synthetic_value(kind: str | None, rng: random.Random) -> str:
    """Generate a random PII value of the given ``kind``, or a hard negative if ``kind`` is None."""
    value = fill_template(
        rng.choice(_VALUE_TEMPLATES[kind] if kind else _HARD_NEGATIVE_TEMPLATES), rng
    )
    if kind == "card":
        return value[:-1] + str(-luhn_sum(re.sub(r"\D", "", value[:-1]) + "0") % 10)
    return value


def fill_template(template: str, rng: random.Random) -> str:
    """Replace each placeholder in the template with random characters."""

    def fill_placeholder(placeholder: re.Match) -> str:
        length = rng.randint(int(placeholder[2]), int(placeholder[3] or placeholder[2]))
        return "".join(rng.choices(_ALPHABETS[placeholder[1]], k=length))

    return _PLACEHOLDER.sub(fill_placeholder, template)

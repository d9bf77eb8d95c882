import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tastebridge.llm import queries, url_filter
from tastebridge.llm.boosting import Boosting
from tastebridge.llm.url_examples import bootstrap_url_model
from tastebridge.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    entropy,
    fit_url_model,
    classify_urls,
)
from tastebridge.sources.scratch import scratch_scope
from tests.llm.corpora import (
    sorted_rows,
    collect_by_id,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import make_df

LABELLED_SCHEMA = "page_id BIGINT, url STRING, blocked BOOLEAN"


def invented_url(number: int) -> tuple:
    """Generate a labelled URL row. Blocked URLs have a random hex host, a low-cost TLD or many query parameters."""
    rng, (name, *path_segments) = random.Random(number), prose(number, 4).split()
    block_reason = rng.choice(["host", "suffix", "query", None, None, None])
    host = f"{rng.getrandbits(48):x}" if block_reason == "host" else name
    suffix = rng.choice(
        ["top", "xyz"] if block_reason == "suffix" else ["com", "org", "net"]
    )
    query = "&".join(
        f"p{i}=1"
        for i in range(
            rng.randint(4, 7) if block_reason == "query" else rng.randint(0, 2)
        )
    )
    return (
        number,
        f"https://{host}.example.{suffix}/{'/'.join(path_segments[: rng.randrange(4)])}?{query}",
        bool(block_reason),
    )


def test_parses_urls_and_applies_rules(spark, tmp_path):
    expected = {
        "https://WWW.Example.NET/en/a?x=/b#c": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
        "http://net/": ("net", "/", "net/", BLOCK),
        "http://example.net": ("example.net", "", None, ALLOW),
        "http://example.net?u=http://a.net/": ("example.net", "", None, ALLOW),
        "http://example.net:80/": ("example.net:80", "/", None, ALLOW),
        "http://planet/x\ny": ("planet", "/x\ny", None, ALLOW),
        "://É.example.com/de/#": ("É.example.com", "/de/", "example.com/de/", BLOCK),
        "ftp://a.org/fr/"
        + "x" * 100_000: ("a.org", "/fr/" + "x" * 100_000, "org/fr/", ALLOW),
        "example.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    result = collect_by_id(
        queries.url_verdicts(spark, write_corpus(tmp_path, pages=enumerate(expected)))
    )
    assert [tuple(result[page_id][1:5]) for page_id in range(len(expected))] == list(
        expected.values()
    )


def test_trees_classify_held_out_urls_without_python_udfs(capsys):
    model = fit_url_model(
        make_df(map(invented_url, range(1500)), LABELLED_SCHEMA),
        Boosting(max_rows=1000),
    )
    held_out = list(map(invented_url, range(5000, 5400)))
    classified_df = classify_urls(make_df(held_out, LABELLED_SCHEMA), model)
    verdicts = collect_by_id(classified_df)
    assert (
        sum(
            (verdicts[page_id].verdict == BLOCK) == blocked
            for page_id, _, blocked in held_out
        )
        >= 0.98 * 400
    )
    assert model.suffixes.agg(F.sum("suffix_urls")).first()[0] == 1500
    classified_df.explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)


def test_bootstrapped_model_generalizes_to_unseen_hosts(spark, data_root):
    """Neither these hosts nor their benign words appear in the training data."""
    pages_df = queries.read_corpus_table(spark, str(data_root / "sf0.01"), "pages")
    blocked_terms = queries.BLOCKED_HOST_TERMS
    benign_names = "red-cross town-hall bakery x-ray-clinic web3 24h-chemist".split()
    labels = {
        name: False
        for name in [
            *benign_names,
            *(f"{first}-{second}" for first in benign_names for second in benign_names),
        ]
    }
    labels |= {
        template.format(term): True
        for term in blocked_terms
        for template in ("{}", "mega-{}", "{}24")
    }
    labels |= {f"{random.Random(seed).getrandbits(72):x}": True for seed in range(10)}
    url_templates = ("https://{}.example.org/", "http://www.{}.example.com/de/7?page=2")
    held_out = [
        (blocked, template.format(name))
        for name, blocked in labels.items()
        for template in url_templates
    ]
    classified_df = classify_urls(
        make_df(held_out, "page_id BOOLEAN, url STRING"),
        bootstrap_url_model(pages_df, blocked_terms),
    )
    confusion_matrix = Counter(
        (row.page_id, row.verdict) for row in classified_df.collect()
    )
    assert (
        9 * max(confusion_matrix[False, BLOCK], confusion_matrix[True, ALLOW])
        <= confusion_matrix[True, BLOCK]
    )


def test_decision_stump_selects_highest_gain_split():
    rng = random.Random(2)
    points = [(rng.randrange(12), rng.randrange(12)) for _ in range(300)]
    rows = [(a, b, rng.random() < (a + 2 * b) / 33) for a, b in points]
    model = Boosting(trees=1, depth=1).fit(
        make_df(rows, "a INT, b INT, label BOOLEAN"), ["a", "b"], "label"
    )
    base_prob = 1 / (1 + math.exp(-model.base_log_odds))

    def compute_gain(split: tuple[str, float]) -> float:
        child_labels = (
            [
                row[2]
                for row in rows
                if (row["ab".index(split[0])] <= split[1]) == is_left
            ]
            for is_left in (True, False)
        )
        return sum(
            (len(labels) * base_prob - sum(labels)) ** 2
            / (len(labels) * base_prob * (1 - base_prob) + 1)
            for labels in child_labels
        )

    assert model.trees[0][:2] == max(
        ((feature, threshold + 0.5) for feature in "ab" for threshold in range(11)),
        key=compute_gain,
    )


def test_saved_model_loads_after_scratch_cleanup(spark, tmp_path):
    urls_df = make_df(map(invented_url, range(200)), LABELLED_SCHEMA)
    with scratch_scope():
        model = fit_url_model(urls_df, Boosting(trees=5))
        expected = sorted_rows(classify_urls(urls_df, model))
        url_filter.save_url_model(spark, model, tmp_path)
    assert (
        sorted_rows(classify_urls(urls_df, url_filter.load_url_model(spark, tmp_path)))
        == expected
    )


def test_handles_edge_case_rows_and_tied_rules():
    untrained_model = fit_url_model(
        make_df([(1, "http://a.b/", None)], LABELLED_SCHEMA)
    )
    pages_df = with_conflicting_columns(
        make_df([(None, "http://a.b/cd")] * 2 + [(1, None)], LABELLED_SCHEMA),
        "host",
        "suffix",
        "verdict",
    )
    classified_df = classify_urls(
        pages_df, untrained_model, [Rule(ALLOW, "a.b", "/"), Rule(BLOCK, "b", "/cd")]
    )
    assert (
        sorted_rows(classified_df.select("page_id", "rule", "verdict"))
        == [(1, None, ALLOW)] + [(None, "b/cd", BLOCK)] * 2
    )
    assert classify_urls(pages_df.limit(0), untrained_model).collect() == []


def test_entropy_matches_shannon_formula():
    texts = ["", "aaaa", "abab", "é😀.*\\", prose(1)]
    expected = [
        -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())
        for text in texts
    ]
    actual = (
        make_df([(text,) for text in texts], "text STRING")
        .select(entropy(F.col("text")))
        .collect()
    )
    assert [row[0] for row in actual] == pytest.approx(expected)

import random
import re
from collections import Counter
from statistics import fmean, pvariance

import pytest

from tastebridge.llm import queries
from tastebridge.llm.quality import (
    fit_beta_prior,
    drop_low_quality,
    evaluate_quality,
    compute_text_statistics,
)
from tests.llm.corpora import (
    sorted_rows,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import make_df


def counted_by_hand(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        pos + offset
        for pos, gram in enumerate(trigrams)
        if trigram_counts[gram] > 1
        for offset in range(3)
    }
    counts = (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return *counts, len(repeated), len(words) < 50 or 2 * len(repeated) > len(words)


def test_statistics_match_reference_counts(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "é😀",
        "#|",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\v",
        "\xa0",
        "\x85",
    ]
    texts = [
        None,
        "",
        " \n ",
        "a",
        "a a",
        "a a a",
        "a a a a",
        "x\n \nx\n \nx ",
        prose(1, 30_000),
        prose(2, 30) * 3,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(60)]
    result = collect_by_id(
        queries.host_quality(spark, write_corpus(tmp_path, documents=enumerate(texts)))
    )
    assert {doc_id: tuple(row[1:7]) for doc_id, row in result.items()} == dict(
        enumerate(map(counted_by_hand, texts))
    )
    assert not any(row.kept and row.base_failed for row in result.values())


def test_blocks_host_only_with_sufficient_evidence():
    host_counts = {f"good{i}": (i % 4, 20) for i in range(30)} | {
        "farm": (36, 40),
        "tiny": (2, 3),
    }
    rows = [
        (host, "too short" if i < failed else prose(i))
        for host, (failed, total) in host_counts.items()
        for i in range(total)
    ]
    docs = documents((doc_id, text, host) for doc_id, (host, text) in enumerate(rows))
    quality_rows = evaluate_quality(docs).collect()
    assert set(collect_by_id(drop_low_quality(docs))) == {
        row.doc_id for row in quality_rows if row.kept
    }
    assert {row.host for row in quality_rows if row.host_blocked} == {"farm"}
    assert all(
        row.kept == (not row.failed and row.host != "farm") for row in quality_rows
    )
    rates = {row.host: row.host_rate for row in quality_rows}
    assert rates["good0"] > 0 and rates["tiny"] < 0.5 < rates["farm"] < 36 / 40

    observed_rates = [failed / total for failed, total in host_counts.values()]
    mean = fmean(observed_rates)
    mean_inverse_size = fmean(1 / total for _, total in host_counts.values())
    strength = (1 - mean_inverse_size) / (
        pvariance(observed_rates) / (mean * (1 - mean)) - mean_inverse_size
    ) - 1
    posterior_means = {
        host: (failed + mean * strength) / (total + strength)
        for host, (failed, total) in host_counts.items()
    }
    assert rates == pytest.approx(posterior_means)


def test_fit_beta_prior_recovers_true_parameters():
    rng = random.Random(2)
    rates = [(rng.choice([2, 10, 200]), rng.betavariate(2, 8)) for _ in range(4000)]
    hosts = [
        (size, sum(rng.random() < rate for _ in range(size))) for size, rate in rates
    ]
    assert fit_beta_prior(
        make_df(hosts, "documents BIGINT, failures BIGINT")
    ) == pytest.approx((2, 8), rel=0.2)


def test_filter_evaluates_rows_independently_and_preserves_columns():
    good = [
        (1, prose(1), "a"),
        (1, prose(1), "a"),
        (None, prose(2), "a"),
        (2, prose(3), None),
        (3, prose(4), "a"),
    ]
    symbol_heavy_text = prose(5).replace(" ", "### ")
    bad = [
        (None, "short", None),
        (3, symbol_heavy_text, "a"),
        (4, None, None),
        (5, "", None),
        (6, prose(6) + "\nsame" * 9, None),
    ]
    docs = with_conflicting_columns(
        documents(good + bad), "host", "kept", "n_words", "words"
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert sorted_rows(filtered_df) == sorted_rows(
        with_conflicting_columns(documents(good), "host", "kept", "n_words", "words")
    )


def test_empty_input_returns_no_rows():
    assert evaluate_quality(documents([])).collect() == []


def test_text_statistics_plan_has_no_python_udf_or_shuffle(capsys):
    compute_text_statistics(documents([(1, "a")])).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)

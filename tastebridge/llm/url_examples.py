"""Training URLs for when no reviewed labels are available. All generated hosts are synthetic and built in Spark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebridge.llm.url_filter import UrlModel, fit_url_model, label_by_terms

# Words for benign hosts. The last few are hard negatives that contain an unwanted term only as a substring.
_BENIGN_WORDS = (
    "news city library school garden travel music open best free online world daily home shop health museum photo "
    "sport club science local team green star live top win cheap kitchen river market "
    "roads threads alphabets adulthood pharmacology downloads"
).split()
_PREFIXES = ("", "", "www.", "m.", "blog.")
_SUFFIXES = (".example.com", ".example.org", ".example.net", ".example", ".test")
_PATHS = (
    "",
    "/",
    "/en/",
    "/about.html",
    "/2024/05/17/a-long-title-of-a-post",
    "/fr/1234",
    "/item?id=77&ref=x",
)


def bootstrap_url_model(pages: DataFrame, unwanted_terms: Sequence[str]) -> UrlModel:
    """Fit a model on the URLs of ``pages``, weakly labelled by host terms, plus :func:`generate_synthetic_urls`."""
    return fit_url_model(
        label_by_terms(pages, unwanted_terms).union(
            generate_synthetic_urls(pages.sparkSession, unwanted_terms)
        )
    )


def generate_synthetic_urls(
    spark: SparkSession, unwanted_terms: Sequence[str], count: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate ``url, blocked`` rows. Blocked hosts contain an unwanted term as a whole word, or a random hex string.

    Hyphens, numbers, depth, suffixes and paths are sampled the same way for both classes to avoid label leakage.
    """

    def rand_int(salt: str, upper_bound: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(seed), F.lit(salt)), upper_bound).cast(
            "int"
        )

    def choice(salt: str, values: Sequence[str]) -> Column:
        return F.lit(list(values))[rand_int(salt, len(values))]

    kind = rand_int("kind", 8)
    random_hex = F.substring(
        F.md5(F.concat_ws(":", "id", F.lit(seed))), 1, rand_int("digits", 12) + 14
    )
    blocked_word = F.when(kind < 2, choice("term", unwanted_terms)).when(
        kind == 2, random_hex
    )
    left, right = (
        F.when(rand_int(side, 3) == 0, choice(f"{side} word", _BENIGN_WORDS))
        for side in ("left", "right")
    )
    year = F.when(rand_int("dated", 8) == 0, rand_int("year", 40) + 1990)
    numbered_word = F.when(
        rand_int("numbered", 8) == 0,
        F.concat(choice("numbered word", _BENIGN_WORDS), rand_int("number", 100)),
    )
    host_name = F.concat_ws(
        "-",
        numbered_word,
        left,
        blocked_word.otherwise(choice("word", _BENIGN_WORDS)),
        right,
        year,
    )
    parts = (
        choice("prefix", _PREFIXES),
        host_name,
        choice("suffix", _SUFFIXES),
        choice("path", _PATHS),
    )
    url = F.concat(choice("scheme", ("http://", "https://")), *parts)
    return spark.range(count).select(url.alias("url"), (kind <= 2).alias("blocked"))

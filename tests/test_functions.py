import math
from datetime import date

from pyspark.sql import functions as F

from tastebridge.functions.dates import utc_day, utc_month
from tastebridge.functions.numeric import (
    cosine,
    deviation,
    is_finite,
    power_of_two_below,
    quantize,
    sum_modulo,
    whole_stars,
)
from tests.support import make_df, timestamp_at_hour


def evaluate(function, values, data_type="DOUBLE"):
    df = make_df([(value,) for value in values], f"x {data_type}").select(
        function(F.col("x"))
    )
    return [row[0] for row in df.collect()]


def test_is_finite_handles_nan_infinity_and_null():
    assert evaluate(is_finite, [0, -1e308, math.nan, -math.inf, None]) == [
        True,
        True,
        False,
        False,
        None,
    ]


def test_quantize_rounds_half_away_from_zero():
    assert evaluate(quantize, [1 / 1024, -1 / 1024, 0.1 + 0.2, 1 - 1e-16]) == [
        0.000976563,
        -0.000976563,
        0.3,
        1.0,
    ]


def test_quantize_never_returns_negative_zero():
    (zero,) = evaluate(quantize, [-1e-17])
    assert math.copysign(1, zero) == 1


def test_whole_stars_rounds_half_up_and_clamps_to_rating_scale():
    values = [2.5, 3.5 - 1e-15, 3.499, -7, 1e300, None]
    assert evaluate(whole_stars, values) == [3, 4, 3, 1, 5, None]


def test_deviation_ignores_floating_point_error_but_preserves_small_values():
    assert evaluate(lambda x: deviation(x, F.lit(0.3)), [0.1 + 0.2]) == [0]
    assert evaluate(lambda x: deviation(x, F.lit(0.0)), [1e-20]) == [1e-20]


def test_cosine_of_a_zero_vector_is_null():
    assert evaluate(lambda x: cosine(x, x * x, F.lit(1.0)), [0, -3]) == [None, -1]


def test_power_of_two_below_is_exact_at_boundaries():
    counts = [1, 2, 3, 8, 2**29, 2**53 - 1]
    assert evaluate(power_of_two_below, counts, "BIGINT") == [1, 2, 2, 8, 2**29, 2**52]


def test_sum_modulo_handles_overflow_and_negative_ids():
    ids = [2**63 - 1, -(2**63), -3]
    assert evaluate(lambda x: sum_modulo(x, x, 5), ids, "BIGINT") == [
        (2 * value) % 5 for value in ids
    ]


def test_utc_day_and_month_ignore_session_time_zone(configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    timestamps = [timestamp_at_hour(-0.001), timestamp_at_hour(0)]
    assert evaluate(utc_day, timestamps, "TIMESTAMP") == [
        date(2024, 12, 31),
        date(2025, 1, 1),
    ]
    assert evaluate(utc_month, timestamps, "TIMESTAMP") == ["2024-12", "2025-01"]

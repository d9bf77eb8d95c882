"""Numeric helpers for ratings and similarities."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Rating scale bounds, and the minimum rating for an item to count as liked.
MIN_RATING = 1.0
MAX_RATING = 5.0
LIKED_RATING = 4.0

_RELATIVE_NOISE = 1e-12
_ONE_PLUS_EPSILON = math.nextafter(1.0, 2.0)


def is_finite(value: Column) -> Column:
    """Check whether a value is finite: false for NaN and infinities, null for null input."""
    return F.abs(value) < math.inf


def quantize(value: Column, decimals: int = 9) -> Column:
    """Round half away from zero, so that distributed summation order cannot affect tie-breaking.

    ``F.round`` allocates a BigDecimal per row, which is too slow for billions of pairs. ``rint``
    rounds half to even, so the value is first scaled by 1 + epsilon. Adding 0 normalizes -0 to 0.
    """
    scale = 10.0**decimals
    return F.rint(value * scale * _ONE_PLUS_EPSILON) / scale + 0.0


def quantize_array(values: np.ndarray) -> np.ndarray:
    """Round a NumPy array inside a task, with results bit-identical to :func:`quantize`."""
    return np.rint(values * 1e9 * _ONE_PLUS_EPSILON) / 1e9 + 0.0


def top_k_per_row(
    scores: np.ndarray, k: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (row, column) indices of each row's top ``k`` scores, excluding -inf. Ties go to the first column."""
    num_cols = scores.shape[1]
    k = np.minimum(k, num_cols)
    ordered_scores = (
        np.sort(scores, axis=1)
        if k.ndim
        else np.partition(scores, num_cols - k, axis=1)
    )
    cutoff = np.maximum(
        ordered_scores[np.arange(len(scores)), num_cols - k], -np.finfo(float).max
    )[:, None]
    above_cutoff = scores > cutoff
    at_cutoff = scores == cutoff
    ties_to_keep = k - above_cutoff.sum(axis=1)
    return np.nonzero(
        above_cutoff
        | at_cutoff
        & (at_cutoff.cumsum(axis=1, dtype=np.int32) <= ties_to_keep[:, None])
    )


def deviation(value: Column, expected: Column) -> Column:
    """Return ``value - expected``, or exactly 0 if the difference is within floating-point tolerance.

    A user who always rates 0.1 must have a zero norm rather than residuals of 1e-17.
    """
    difference = value - expected
    return F.when(F.abs(difference) <= F.abs(value) * _RELATIVE_NOISE, 0.0).otherwise(
        difference
    )


def cosine(dot: Column, left_sum_squares: Column, right_sum_squares: Column) -> Column:
    """Compute cosine similarity from a dot product and sums of squares; null if either norm is 0."""
    return F.try_divide(dot, F.sqrt(left_sum_squares * right_sum_squares))


def sign(value: Column) -> Column:
    """Return the sign as an integer (-1, 0 or 1), suitable for use as a join key."""
    return F.signum(value).cast("int")


def explode_signs() -> Column:
    """Generate one row for each possible value of :func:`sign`."""
    return F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))


def clamp(value: Column) -> Column:
    """Clamp a value to the rating scale, preserving nulls."""
    return (
        F.when(value < MIN_RATING, MIN_RATING)
        .when(value > MAX_RATING, MAX_RATING)
        .otherwise(value)
    )


def whole_stars(value: Column) -> Column:
    """Clamp a value to the rating scale and round half up to a whole rating."""
    return F.floor(clamp(quantize(value)) + 0.5).cast("double")


def dot_product(left: Column, right: Column) -> Column:
    """Compute the dot product of two equal-length arrays."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def power_of_two(exponent: Column) -> Column:
    """Return ``1 << exponent`` as a 64-bit integer."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), exponent)


def power_of_two_below(count: Column) -> Column:
    """Return the largest power of two less than or equal to a positive integer."""
    return power_of_two(F.length(F.bin(count)) - 1)


def sum_modulo(left: Column, right: Column, modulus: int) -> Column:
    """Compute ``pmod(left + right, modulus)``, even when the sum itself would overflow."""
    return F.pmod(F.pmod(left, modulus) + F.pmod(right, modulus), modulus).cast("int")

import math

import pytest
from pyspark.errors import PySparkException

from tastebridge.operators import audits
from tastebridge.operators.audits import audit_holdout, audit_ratings
from tastebridge.operators.profiles import (
    from_profiles,
    invert_profiles,
    to_profile_pages,
    to_profiles,
)
from tastebridge.operators.ratings import center, mean_ratings, swap_roles
from tastebridge.sources.dataset import SCHEMAS
from tests.samples import DENSE, SPARSE, INVALID_RATINGS
from tests.support import assert_rows, flatten, make_df


def test_means_include_zeros_and_skip_invalid_rows():
    ratings = make_df(DENSE + INVALID_RATINGS)
    assert_rows(
        mean_ratings(ratings, "user_id"), [(1, 3, 2), (2, 3, 7 / 3), (3, 3, 10 / 3)]
    )
    assert_rows(
        mean_ratings(ratings, "item_id"), [(4, 3, 2), (5, 3, 7 / 3), (6, 3, 10 / 3)]
    )


def test_means_include_duplicate_ratings():
    assert_rows(
        mean_ratings(make_df([(1, 2, 1), (1, 2, 1), (1, 3, 4)]), "user_id"), [(1, 3, 2)]
    )


def test_mean_centering_by_user():
    residuals = {
        1: {4: -1, 5: 1, 6: 0},
        2: {4: 2 / 3, 5: -7 / 3, 6: 5 / 3},
        3: {4: -4 / 3, 5: 2 / 3, 6: 2 / 3},
    }
    assert_rows(
        center(make_df(DENSE + INVALID_RATINGS), "user_id").drop("rating"),
        flatten(residuals),
    )


def test_swap_roles_round_trips():
    swapped = swap_roles(make_df(SPARSE))
    assert_rows(swapped, [(item, user, rating) for user, item, rating in SPARSE])
    assert_rows(swap_roles(swapped), SPARSE)


def test_profiles_are_sorted_and_keep_duplicates():
    (profile,) = to_profiles(
        make_df([(1, 9, 2), (1, 3, 5), (1, 3, 1), (1, 3, 1)] + INVALID_RATINGS),
        "user_id",
    ).collect()
    assert profile.ratings == [(3, 1), (3, 1), (3, 5), (9, 2)]


def test_invert_profiles_keeps_all_valid_entries():
    exports = [
        (1, [(7, 4), None, (None, 2), (8, math.nan)]),
        (1, [(7, 4)]),
        (2, []),
        (3, None),
        (None, [(7, 1)]),
    ]
    item_profiles = invert_profiles(
        make_df(exports, SCHEMAS["profile_exports"]), "user_id"
    )
    assert_rows(from_profiles(item_profiles, "item_id"), [(1, 7, 4), (1, 7, 4)])


def test_pages_respect_page_size_and_cover_full_profile(many_partitions):
    ratings = [(user, 0, user % 5) for user in range(23)]
    pages = sorted(
        to_profile_pages(make_df(ratings), "item_id", page_size=10).collect()
    )
    assert [len(page.ratings) for page in pages] == [10, 10, 3]
    assert [entry for page in pages for entry in page.ratings] == [
        (user, rating) for user, _, rating in ratings
    ]
    with pytest.raises(ValueError):
        to_profile_pages(make_df(ratings), "item_id", page_size=0)


def test_rating_audit_counts_data_quality_issues_by_type():
    ratings = [(1, 1, 3), (1, 1, 3), (2, 1, 0), (2, 1, 6), (3, 2, 5)] + INVALID_RATINGS
    assert audit_ratings(make_df(ratings)).first().asDict() == {
        "total_rows": 10,
        "missing_id": 2,
        "bad_rating": 3,
        "off_scale": 2,
        "repeated_keys": 2,
        "conflicting_keys": 1,
        "largest_group": 4,
        "row_pairs": 12,
    }


def test_rating_audit_raises_on_pair_count_overflow(monkeypatch):
    monkeypatch.setattr(audits, "_LARGEST_BIGINT", 11)
    with pytest.raises(PySparkException, match="row_pairs does not fit a bigint: 12"):
        audit_ratings(make_df([(user, 1, 3) for user in range(4)])).collect()


def test_holdout_audit_distinguishes_all_statuses():
    statuses = {
        (1, 10): "leaked",
        (9, 99): "unseen_both",
        (9, 10): "unseen_user",
        (1, 99): "unseen_item",
        (5, 10): "no_neighbor",
        (4, 10): "covered",
    }
    audit = audit_holdout(
        make_df(SPARSE + INVALID_RATINGS),
        make_df([(*key, 3) for key in statuses] * 2 + INVALID_RATINGS),
    )
    assert_rows(audit, [(*key, 2, status) for key, status in statuses.items()])

"""Synthetic test data: small inputs with known results, and a generated dataset that covers edge cases."""

from __future__ import annotations

import math
import random

from tests.support import make_event, flatten, timestamp_at_hour

DENSE = flatten({1: {4: 1, 5: 3, 6: 2}, 2: {4: 3, 5: 0, 6: 4}, 3: {4: 2, 5: 4, 6: 4}})

# User 3 is negatively correlated with the others, user 4 has constant ratings, and user 5 has no co-rated items.
SPARSE = flatten(
    {
        1: {10: 5, 11: 3, 12: 4},
        2: {10: 4, 11: 2, 12: 5, 13: 1},
        3: {10: 1, 11: 5, 13: 4},
        4: {11: 3, 12: 3},
        5: {14: 2},
    }
)
# User 9 and item 99 are not in the training data.
SPARSE_CASES = [(1, 13, 2), (3, 12, 2), (4, 10, 4), (5, 10, 3), (9, 10, 4), (1, 99, 3)]

INVALID_RATINGS = [
    (None, 10, 3),
    (1, None, 3),
    (1, 13, None),
    (2, 14, math.nan),
    (3, 12, math.inf),
]

# Product 2 is connected to the target domain only through product 1; products 3 and 4 are disconnected from it.
SOURCE = flatten(
    {
        1: {10: 5, 11: 1, 12: 4, 15: 2},
        2: {12: 5, 15: 1, 16: 4},
        3: {20: 5, 21: 1},
        4: {20: 4, 21: 2},
    }
)
TARGET = flatten(
    {
        1001: {10: 4, 11: 2, 13: 5},
        1002: {10: 1, 11: 5, 13: 2, 14: 4},
        1003: {10: 2, 11: 4, 14: 5},
    }
)
TARGET_CASES = [(1001, 14, 2), (1003, 13, 3), (1002, 12, 1), (1002, 20, 3)]
TARGET_PREDICTIONS = [(1001, 14, 5, 2), (1003, 13, 3, 3), (1002, 12, 5, 1)]

_RATING_VALUES = (0, 1, 1.5, 2, 2.5, 3, 3, 3.5, 4, 4, 4.5, 5, 5, -1, 10)


def skewed_rows(
    rng: random.Random,
    size: int,
    row_ids: range,
    column_ids: range,
    values=_RATING_VALUES,
) -> list[tuple]:
    """Generate skewed matrix entries (a third in one column, many in one row) with duplicates, nulls and NaN."""
    entries = [
        (
            row_ids[3] if rng.random() < 0.12 else rng.choice(row_ids),
            rng.choices(
                [column_ids[5], column_ids[2], rng.choice(column_ids)], [33, 10, 57]
            )[0],
            rng.choice(values),
        )
        for _ in range(size)
    ]
    constant_entries = [
        (row_ids.stop, column_id, values[5]) for column_id in column_ids[2:7]
    ]
    invalid_entries = [
        (None, column_ids[5], 3),
        (row_ids[0], None, 3),
        (row_ids[1], column_ids[1], None),
        (row_ids[2], column_ids[5], math.nan),
    ]
    return entries + entries[:4] + [entries[5]] * 6 + constant_entries + invalid_entries


def skewed_events(
    rng: random.Random, size: int, users: range, items: range
) -> list[tuple]:
    """Generate an out-of-order event log with rating deletions, tied timestamps and duplicate deliveries."""
    ratings = skewed_rows(rng, size, users, items, (*_RATING_VALUES, None, None))
    events = [
        make_event(event_id, *row, at=rng.randrange(0, 1000, 20))
        for event_id, row in enumerate(ratings)
    ]
    return events + rng.sample(events, size // 10)


def skewed_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all dataset tables with hot keys in both key columns. Some IDs are negative or exceed 32 bits."""
    rng = random.Random(seed)
    users = range(2**32, 2**32 + 70)
    items = range(-20, 45)
    source_products = range(40)
    target_products = range(36, 70)
    customers = range(500, 560)

    def add_timestamps(rows: list[tuple]) -> list[tuple]:
        return [
            (
                *row,
                timestamp_at_hour(rng.randrange(3000)) if rng.random() < 0.95 else None,
            )
            for row in rows
        ]

    ratings = {
        "train": skewed_rows(rng, 420, users, items),
        "test": skewed_rows(
            rng,
            160,
            range(users.start, users.stop + 5),
            range(items.start, items.stop + 5),
        ),
        "source": skewed_rows(rng, 150, source_products, customers),
        "target": skewed_rows(rng, 110, target_products, customers[:40]),
        "target_test": skewed_rows(rng, 60, target_products, customers),
    }
    lines = [
        (folder, "\t".join(map(str, row)))
        for folder, rows in ratings.items()
        for row in rows
    ]
    lines += [
        ("affiliate", f"i{item}::u{user}::0::{rating}")
        for user, item, rating in ratings["test"]
    ]
    categories = ("FILM", "BOOK", "SET", "GAME")
    return {
        "rating_lines": [
            (line_number, *line) for line_number, line in enumerate(lines)
        ],
        "train_ratings": add_timestamps(ratings["train"]),
        "test_ratings": add_timestamps(ratings["test"]),
        "rating_events": skewed_events(rng, 700, users[:40], items[:25]),
        "profile_exports": [
            (user, [(item, rating), None]) for user, item, rating in ratings["train"]
        ]
        + [(1, None)],
        "neighbor_edges": [
            (src, dst, sim)
            for dst, src, sim in skewed_rows(
                rng, 150, users, users, (-1, -0.5, -0.3, 0, 0.2, 0.7, 1)
            )
        ],
        "source_ratings": ratings["source"],
        "target_ratings": ratings["target"],
        "target_tests": ratings["target_test"],
        "shop_ratings": [
            (
                None if product is None else f"{categories[product % 4]}-{product:x}",
                customer and f"é {customer}",
                rating,
            )
            for product, customer, rating in ratings["source"] + ratings["target"]
        ],
    }

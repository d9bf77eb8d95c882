"""Test that profiles shared by many blocks are serialized into payloads containing only the requested lists."""

import random
from tastebridge.operators.parcels import deserialize_payloads, fetch_block_payloads
from tests.support import assert_rows, make_df


def test_block_receives_each_requested_list_once():
    entries = make_df(
        [(0, "a", 2), (0, "a", None), (0, "b", 3), (1, "a", 4), (3, "c", 5)],
        "depot INT, id STRING, x INT",
    )
    requests = [
        (7, 0, "a"),
        (7, 0, "a"),
        (7, 1, "a"),
        (7, 0, "z"),
        (8, 1, "b"),
        (8, 2, "a"),
    ]
    payloads = fetch_block_payloads(
        make_df(requests, "block INT, depot INT, id STRING"), entries, "id", 5
    ).toArrow()
    assert payloads["block"].to_pylist() == [7, 7]
    assert_rows(deserialize_payloads(payloads), [("a", [2, None]), ("a", [4])])

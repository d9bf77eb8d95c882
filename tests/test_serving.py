"""Test that a saved model matches the fitted model's predictions without shuffling its bucketed tables."""

import random
from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tastebridge.models.neighborhood import Neighborhood, NeighborhoodModel
from tastebridge.operators import pages
from tastebridge.operators.pages import ListLookup, PagedLists
from tastebridge.session import TILE_ROWS_SETTING
from tastebridge.sources.scratch import materialize
from tests.dense_model import DenseModel, blockbuster_ratings
from tests.samples import SPARSE, SPARSE_CASES, skewed_rows
from tests.support import assert_rows, counting_rows, make_df, collect_sorted_rows


def chain_model(spark, num_users: int, base_dir) -> NeighborhoodModel:
    user_items = spark.range(num_users).selectExpr(
        "id AS user_id", "explode(array(id DIV 4, (id + 2) DIV 4)) AS item_id"
    )
    Neighborhood().fit(
        user_items.selectExpr("*", "1D + pmod(hash(*), 5) AS rating")
    ).save(base_dir / str(num_users))
    return NeighborhoodModel.load(spark, base_dir / str(num_users))


def operators_to_first_join(df: DataFrame) -> list[str]:
    """Return the physical plan operators from each model table scan up to the first join that consumes it."""
    plan_lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    path, scan_paths = [], []
    for line in plan_lines:
        node = line.lstrip(" :+-")
        depth = len(line) - len(node)
        path = [(level, name) for level, name in path if level < depth] + [
            (depth, node.split()[0])
        ]
        if node.startswith("FileScan parquet spark_catalog"):
            scan_paths.append(" ".join(name for _, name in path).rpartition("Join")[2])
    return scan_paths


@pytest.mark.parametrize(
    "busy_tiles", [32, 1], ids=["in place", "sent to its requests"]
)
def test_paged_lists_support_scans_and_lookups(busy_tiles, tiny_tiles, monkeypatch):
    monkeypatch.setattr(pages, "_BUSY_TILES", busy_tiles)
    entries = [("long", member, member * 10) for member in range(30)] + [
        ("short", 4, None)
    ]
    paged_lists = PagedLists.of(
        make_df(entries, "key STRING, member BIGINT, value INT"), page_rows=4
    )
    request_rows = [("long", member) for member in range(25, 35)] + [
        ("short", 4),
        ("short", 5),
        ("none", 4),
    ]
    requests = make_df(request_rows, "key STRING, member INT")
    lookup = ListLookup(paged_lists, requests)
    assert paged_lists.pages.count() > 5
    assert_rows(
        lookup.find(lookup.locate(requests)).select("key", "member", "value"),
        entries[25:],
    )
    assert_rows(
        lookup.entries(lookup.locate(requests.select("key").distinct())), entries
    )


@pytest.mark.parametrize(
    "settings",
    [Neighborhood(item_based=True), Neighborhood("adjusted_cosine", k=20)],
    ids=["complete", "pruned"],
)
def test_loaded_model_predictions_match_fitted_model(
    spark, settings, tiny_tiles, tmp_path, monkeypatch
):
    rng = random.Random(12)
    training, cases = (
        make_df(skewed_rows(rng, size, range(60), range(60))) for size in (700, 200)
    )
    model = settings.fit(training)
    expected = collect_sorted_rows(model.predict(cases))
    model.save(tmp_path / "it's 100% a model", buckets=3)
    monkeypatch.setattr(pages, "_BUSY_TILES", 2)
    loaded = NeighborhoodModel.load(spark, tmp_path / "it's 100% a model")
    assert_rows(loaded.predict(cases), expected, tolerance=1e-10)
    assert_rows(loaded.matrix.cells, model.matrix.cells)
    assert not spark.catalog.listTables()


def test_large_batch_does_not_shuffle_model_tables(spark, tmp_path, configure, request):
    configure({TILE_ROWS_SETTING: 20})
    ratings = blockbuster_ratings(200, 3)
    cases = [(user, item, 3) for user in range(205) for item in range(-3, 30)]
    Neighborhood().fit(make_df(ratings)).save(tmp_path, buckets=3)
    request.getfixturevalue("many_partitions")
    scan_paths = []
    original_write = DataFrameWriter.parquet

    def record_scans_and_write(writer, *args):
        scan_paths.extend(operators_to_first_join(writer._df))
        original_write(writer, *args)

    with patch.object(DataFrameWriter, "parquet", record_scans_and_write):
        predictions = materialize(
            NeighborhoodModel.load(spark, tmp_path).predict(make_df(cases))
        )
    assert len(scan_paths) >= 8 and not [
        operators for operators in scan_paths if "Exchange" in operators
    ]
    assert_rows(
        predictions.select("user_id", "item_id", "score"),
        DenseModel(ratings).scores(cases),
        1e-9,
    )


def test_small_batch_reads_and_large_batch_shuffle_do_not_scale_with_model_size(
    spark, tmp_path, configure
):
    models = [
        chain_model(spark, num_users, tmp_path) for num_users in (10_000, 100_000)
    ]
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    for users, stat_name, max_growth in (
        ((10, 2000, 4000), "read", 1.5),
        (range(10_000), "shuffled", 1.01),
    ):
        row_counts = []
        for model in models:
            with counting_rows(spark) as io_stats:
                assert len(
                    model.predict(
                        make_df([(user, user // 4 + 1, 3) for user in users])
                    ).toArrow()
                ) == len(users)
            row_counts.append(io_stats[stat_name])
        assert 0 < row_counts[1] < max_growth * row_counts[0]


def test_empty_model_or_batch_returns_no_predictions(spark, tmp_path):
    for training, cases in (([], SPARSE_CASES), (SPARSE, [])):
        Neighborhood().fit(make_df(training)).save(tmp_path)
        assert_rows(NeighborhoodModel.load(spark, tmp_path).predict(make_df(cases)), [])


def test_saving_a_model_shuffles_each_edge_once(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    edges = materialize(
        spark.range(100_000).selectExpr(
            "id AS src", "if(id < 500, 0, id DIV 20) AS dst", "1D AS sim"
        )
    )
    model = replace(Neighborhood().fit(make_df(SPARSE)), graph=edges)
    with counting_rows(spark) as io_stats:
        model.save(tmp_path, buckets=3)
    assert 100_000 < io_stats["shuffled"] < 120_000
    assert_rows(NeighborhoodModel.load(spark, tmp_path).graph, edges)

import pytest

from tastebridge.cli import main
from tastebridge.sources.dataset import SCHEMAS
from tastebridge.sources.tables import open_table
from tests.samples import (
    SOURCE,
    SPARSE,
    SPARSE_CASES,
    TARGET,
    TARGET_CASES,
    TARGET_PREDICTIONS,
)
from tests.support import (
    EVENTS,
    PRODUCT_RATINGS,
    assert_rows,
    make_event,
    timestamp_at_hour,
    write_lines,
    write_parquet,
)


def run(*arguments) -> None:
    main([str(argument) for argument in arguments])


def test_evaluate_with_custom_delimiter_and_field_order(tmp_path, capsys):
    train_path = write_lines(
        tmp_path / "train", [f"{rating};{item};{user}" for user, item, rating in SPARSE]
    )
    test_path = write_lines(
        tmp_path / "test",
        [f"{rating};{item};{user}" for user, item, rating in SPARSE_CASES],
    )
    run(
        "evaluate",
        train_path,
        test_path,
        "--metric",
        "cosine",
        "--delimiter",
        ";",
        "--fields",
        2,
        1,
        0,
    )
    assert "model MAE 0.94935" in capsys.readouterr().out


def test_cross_domain_with_id_ranges(spark, tmp_path, capsys):
    input_paths = [
        write_lines(tmp_path / f"{i}.tsv", rows)
        for i, rows in enumerate([SOURCE, TARGET, TARGET_CASES])
    ]
    run(
        "cross-domain",
        *input_paths,
        tmp_path / "out",
        "--source-ids",
        0,
        1000,
        "--target-ids",
        1000,
        9999,
    )
    assert_rows(open_table(spark, tmp_path / "out").read(), TARGET_PREDICTIONS)
    assert_rows(spark.read.parquet(capsys.readouterr().out.strip()), TARGET_PREDICTIONS)


def test_load_train_and_score_end_to_end(spark, tmp_path):
    run(
        "load", tmp_path / "ratings", f"train={write_lines(tmp_path / 'train', SPARSE)}"
    )
    run("train", tmp_path / "ratings", tmp_path / "model", "-k", 1)
    run(
        "score",
        tmp_path / "model",
        write_parquet(tmp_path / "cases.parquet", SPARSE_CASES[:1]),
        tmp_path / "out",
    )
    assert_rows(open_table(spark, tmp_path / "out").read(), [(1, 13, 2, 2, False)])


def test_quarantine_reports_counts_per_input(spark, tmp_path, capsys):
    good_path = write_lines(tmp_path / "good", SPARSE)
    bad_path = write_lines(tmp_path / "bad", ["1\t2\t3", "1\t2"])
    run("quarantine", tmp_path / "out", f"good={good_path}", f"bad={bad_path}")
    assert (
        capsys.readouterr().out
        == "bad: 1 valid lines, 1 rejected\ngood: 13 valid lines, 0 rejected\n"
    )
    assert_rows(open_table(spark, tmp_path / "out").read(), [("bad", "1\t2", "short")])


def test_upsert_and_export(spark, tmp_path):
    run(
        "upsert",
        tmp_path / "table",
        write_parquet(
            tmp_path / "events.parquet", [make_event(1, 2, 3, 4, at=5)], EVENTS
        ),
    )
    run("export", tmp_path / "table", tmp_path / "copy")
    assert_rows(
        spark.read.parquet(str(tmp_path / "copy")), [(2, 3, 4, 1, timestamp_at_hour(5))]
    )


def test_published_output_is_readable_as_plain_parquet(spark, tmp_path, capsys):
    ratings_path = write_parquet(tmp_path / "ratings.parquet", SPARSE)
    run("recommend", ratings_path, tmp_path / "out", "--method", "popular", "-n", 1)
    recommendations = spark.read.parquet(capsys.readouterr().out.strip())
    assert_rows(
        recommendations.select("user_id", "item_id"),
        [(1, 13), (2, 14), (3, 12), (4, 10), (5, 11)],
    )


def test_expand_reads_neighbors_output(spark, tmp_path):
    run(
        "neighbors",
        write_parquet(tmp_path / "ratings.parquet", SPARSE),
        tmp_path / "edges",
        "-k",
        2,
    )
    run("expand", tmp_path / "edges", tmp_path / "expanded")
    updated_edge = (
        open_table(spark, tmp_path / "expanded").read().filter("src = 1 AND dst = 3")
    )
    assert_rows(updated_edge, [(1, 3, 0.577350 * -0.739600)])


def test_refresh_graph_builds_and_then_updates(spark, tmp_path):
    new_rows = [(4, 13, 5)]
    run(
        "refresh-graph",
        tmp_path / "graph",
        write_parquet(tmp_path / "old.parquet", SPARSE),
    )
    all_ratings_path = write_parquet(tmp_path / "all.parquet", SPARSE + new_rows)
    run(
        "refresh-graph",
        tmp_path / "graph",
        all_ratings_path,
        "--changed",
        write_parquet(tmp_path / "new.parquet", new_rows),
    )
    assert_rows(
        open_table(spark, tmp_path / "graph").read().filter("src = 4").select("dst"),
        [(1,), (2,), (3,)],
    )


def test_stream_files_reads_split_output(spark, tmp_path, capsys):
    events_path = write_parquet(
        tmp_path / "log.parquet",
        [make_event(item, 1, item, item, at=item) for item in range(1, 6)],
        EVENTS,
    )
    run("split", events_path, tmp_path / "split")
    paths = dict(line.split(": ") for line in capsys.readouterr().out.splitlines())
    run("stream-files", paths["train"], tmp_path / "job")
    assert_rows(
        open_table(spark, tmp_path / "job" / "user_means").read(), [(1, 4, 10, 2.5)]
    )


def test_downstream_commands_read_latest_split_version(spark, tmp_path, capsys):
    for last_rating in (5, 1):
        events = [
            make_event(item, 1, item, last_rating if item == 4 else 2, at=item)
            for item in range(5)
        ]
        run(
            "split",
            write_parquet(tmp_path / f"{last_rating}.parquet", events, EVENTS),
            tmp_path / "split",
        )
    capsys.readouterr()
    run("versions", tmp_path / "split")
    assert [line.split("\t")[0] for line in capsys.readouterr().out.splitlines()] == [
        "current",
        "superseded",
    ]
    run(
        "evaluate",
        tmp_path / "split" / "train",
        tmp_path / "split" / "test",
        "-k",
        2,
        "--expansions",
        1,
    )
    assert "model MAE 1.0 over 1 cases" in capsys.readouterr().out
    run("export", tmp_path / "split", tmp_path / "copy")
    assert_rows(
        spark.read.parquet(str(tmp_path / "copy")).filter("folder = 'test'"),
        [("test", "1\t4\t1.0")],
    )


def test_item_based_neighbors(spark, tmp_path):
    ratings_path = write_parquet(tmp_path / "ratings.parquet", SPARSE)
    run(
        "neighbors",
        ratings_path,
        tmp_path / "edges",
        "--item-based",
        "--metric",
        "cosine",
        "-k",
        1,
    )
    assert_rows(
        open_table(spark, tmp_path / "edges").read().filter("src = 13"),
        [(13, 12, 1, 1)],
    )


def test_event_streaming_commands(spark, tmp_path):
    events_dir = tmp_path / "events"
    train_path = write_parquet(tmp_path / "training.parquet", SPARSE)
    events_dir.mkdir()
    write_parquet(events_dir / "first.parquet", [make_event(7, 1, 13, 2, at=0)], EVENTS)
    run("train", train_path, tmp_path / "model")
    run("stream-events", "item-means", events_dir, tmp_path / "means")
    run("stream-predictions", tmp_path / "model", events_dir, tmp_path / "log")
    run("stream-errors", train_path, events_dir, tmp_path / "report")
    assert_rows(
        open_table(spark, tmp_path / "means" / "item_means").read(), [(13, 1, 2, 2)]
    )
    assert_rows(
        open_table(spark, tmp_path / "log" / "predictions").read(),
        [(7, 1, 13, 3, 2, False)],
    )
    errors = open_table(spark, tmp_path / "report" / "daily_errors").read()
    assert_rows(errors.select("user_mae", "item_mae"), [(2, 0.5)])


def test_stream_profile(spark, tmp_path):
    matches_path = write_parquet(
        tmp_path / "matches.parquet", [(1, 1001)], "source_id BIGINT, target_id BIGINT"
    )
    for name, rows in {
        "source": [(1, 10, 5), (1, 11, 4)],
        "target": [(1001, 10, 2)],
    }.items():
        (tmp_path / name).mkdir()
        write_parquet(tmp_path / name / "first.parquet", rows, PRODUCT_RATINGS)
    run(
        "stream-profile",
        matches_path,
        tmp_path / "source",
        tmp_path / "target",
        tmp_path / "job",
    )
    profile = open_table(spark, tmp_path / "job" / "target_profile").read()
    assert_rows(profile, [(1001, 10, 2, False), (1001, 11, 4, True)])


def test_cross_domain_recommendations_and_association_rules(spark, tmp_path):
    input_paths = [
        write_parquet(tmp_path / str(i), rows, PRODUCT_RATINGS)
        for i, rows in enumerate([SOURCE, TARGET])
    ]
    run("cross-domain-lists", *input_paths, tmp_path / "lists", "-n", 1)
    run(
        "cross-domain-rules",
        *input_paths,
        tmp_path / "rules",
        "--min-support",
        1,
        "--min-confidence",
        "1/3",
    )
    assert_rows(
        open_table(spark, tmp_path / "lists")
        .read()
        .filter("customer_id = 14")
        .select("product_id"),
        [(1001,)],
    )
    assert_rows(
        open_table(spark, tmp_path / "rules").read(),
        [([1], 1001, 2, 1, 0.5, 0.5 * 9 / 2)],
    )


def test_offers_respect_per_item_limit(spark, tmp_path):
    unanimous_ratings = [
        (user, item, 1 if item == 3 else 5) for user in range(3) for item in (1, 2, 3)
    ]
    ratings_path = write_parquet(
        tmp_path / "ratings.parquet", [*unanimous_ratings, (7, 1, 5), (8, 1, 5)]
    )
    run("offers", ratings_path, tmp_path / "offers", "--per-item", 1)
    assert_rows(open_table(spark, tmp_path / "offers").read(), [(7, 2, 1, 1)])


def test_retrain_promotes_better_model(spark, tmp_path):
    events_path = write_parquet(
        tmp_path / "log.parquet",
        [make_event(1, 2, 20, 1, at=0), make_event(2, 1, 20, 2, at=500)],
        EVENTS,
    )
    run(
        "retrain",
        write_parquet(tmp_path / "ratings.parquet", SPARSE, SCHEMAS["train_ratings"]),
        events_path,
        tmp_path / "job",
    )
    run(
        "score",
        tmp_path / "job" / "model",
        write_parquet(tmp_path / "cases.parquet", [(1, 20, 2)]),
        tmp_path / "out",
    )
    assert_rows(open_table(spark, tmp_path / "out").read(), [(1, 20, 2, 2, False)])


def test_compare_expansions_matches_individual_evaluations(tmp_path, capsys):
    input_paths = write_lines(tmp_path / "train", [*SPARSE, "bad"]), write_lines(
        tmp_path / "test", SPARSE_CASES
    )
    run("compare-expansions", *input_paths, "-k", 2, "--expansions", 1)
    *round_lines, skipped_summary = capsys.readouterr().out.splitlines()
    report = dict(line.split(": ") for line in round_lines)
    assert (len(report), skipped_summary) == (4, "1 bad lines skipped")
    for name, options in {
        "users, 1 rounds": ["--expansions", 1],
        "items, 0 rounds": ["--item-based"],
    }.items():
        run("evaluate", *input_paths, "-k", 2, *options)
        assert report[name].rpartition(",")[0] in capsys.readouterr().out


def test_query_prints_result_preview(data_root, capsys):
    run("query", "user_means", data_root / "sf0.001")
    assert "user_id" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments", [[], ["evaluate", "a", "b", "-k", "-1"], ["query", "unknown", "a"]]
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        run(*arguments)

"""CLI entry point: ``python -m tastebridge COMMAND ...`` or ``spark-submit tastebridge/__main__.py COMMAND ...``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tastebridge.functions.text import ID_TYPES
from tastebridge.jobs.campaigns import publish_offers, publish_rules
from tastebridge.jobs.encode import KeyEncoder
from tastebridge.jobs.evaluate import evaluate_expansions, evaluate_files
from tastebridge.jobs.expand import expand_to_table
from tastebridge.jobs.ingest import (
    load_into_table,
    quarantine_bad_lines,
    write_dense_core,
    write_time_split,
)
from tastebridge.jobs.maintain import PearsonGraphStore, RatingStore
from tastebridge.jobs.promote import retrain_and_promote
from tastebridge.jobs.transfer import predict_across_files, publish_target_lists
from tastebridge.models.neighborhood import Neighborhood, NeighborhoodModel
from tastebridge.models.preferences import PreferenceModel
from tastebridge.models.significance import compare_with_confidence
from tastebridge.operators import recommend
from tastebridge.operators.cross_domain import DomainRule, has_prefix
from tastebridge.operators.ratings import swap_roles
from tastebridge.operators.scoring import PREDICTION_COLUMNS
from tastebridge.operators.similarity import Metric, top_k_neighbors
from tastebridge.operators.unions import labeled_union
from tastebridge.plans.catalog import QUERIES
from tastebridge.plans.evaluation import COMPARED_MODELS
from tastebridge.session import build_session
from tastebridge.sources.dataset import read_table_stream
from tastebridge.sources.rating_files import LineLayout, read_lines, watch_lines
from tastebridge.sources.scratch import scratch_scope
from tastebridge.sources.tables import StoredTable, open_table
from tastebridge.sources.versions import NotPublishedError, VersionedFolder
from tastebridge.streaming.files import ingest_lines
from tastebridge.streaming.monitoring import log_predictions, report_daily_errors
from tastebridge.streaming.ratings import (
    maintain_current_ratings,
    maintain_item_means,
    maintain_item_similarities,
    maintain_user_means,
)
from tastebridge.streaming.transfer import maintain_target_profile
from tastebridge.streaming.trending import maintain_trending_items

Handler = Callable[[SparkSession, Namespace], None]
Options = Callable[[ArgumentParser], object]

_COMMANDS: dict[str, tuple[Handler, Sequence[Options]]] = {}

_RECOMMENDERS = {
    "users": recommend.from_similar_users,
    "items": recommend.from_liked_items,
    "popular": recommend.most_rated,
    "factors": lambda ratings, n: PreferenceModel.fit(ratings).recommend(n),
}
_EVENT_TABLES = {
    "current-ratings": maintain_current_ratings,
    "item-means": maintain_item_means,
    "user-means": maintain_user_means,
    "item-similarities": maintain_item_similarities,
    "trending-items": maintain_trending_items,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and clean up its intermediate results on exit."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tastebridge").setLevel(logging.INFO)
    spark = build_session(f"tastebridge {args.command}")
    with scratch_scope():
        args.handler(spark, args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tastebridge",
        description="Collaborative filtering and cross-domain transfer.",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for add_options in options:
            add_options(subparser)
    return parser


def _register_command(name: str, *options: Options) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _option(*names: str, **kwargs) -> Options:
    return lambda parser: parser.add_argument(*names, **kwargs)


def _path_arguments(*names: str) -> Options:
    return lambda parser: [parser.add_argument(name) for name in names]


def _parse_count(text: str) -> int:
    if int(text) < 0:
        raise ArgumentTypeError("must not be negative")
    return int(text)


def _parse_named_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if not path:
        raise ArgumentTypeError("expected NAME=PATH")
    return name, path


def _add_layout_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--delimiter",
        default="\t",
        help="between the fields of a line (default: a tab)",
    )
    parser.add_argument(
        "--fields",
        nargs=3,
        type=_parse_count,
        default=[0, 1, 2],
        metavar=("USER", "ITEM", "RATING"),
    )
    parser.add_argument("--id-type", choices=ID_TYPES, default="bigint")


def _build_layout(args: Namespace) -> LineLayout:
    return LineLayout(args.delimiter, *args.fields, args.id_type, args.id_type)


def _add_domain_options(parser: ArgumentParser) -> None:
    for domain in ("source", "target"):
        group = parser.add_mutually_exclusive_group()
        group.add_argument(
            f"--{domain}-ids", nargs=2, type=int, metavar=("FIRST", "LAST")
        )
        group.add_argument(f"--{domain}-prefixes", nargs="+", metavar="PREFIX")


def _build_domain_rule(
    id_range: Sequence[int] | None, prefixes: Sequence[str] | None
) -> DomainRule | None:
    if id_range:
        return lambda product_id: product_id.between(*id_range)
    return has_prefix(*prefixes) if prefixes else None


def _read(spark: SparkSession, path: str) -> DataFrame:
    """Read a table published by another command, falling back to plain Parquet."""
    try:
        return open_table(spark, path).read()
    except NotPublishedError:
        return spark.read.parquet(path)


def _publish(df: DataFrame, path: str) -> None:
    StoredTable(df.sparkSession, path).replace(df)
    _print_location(df.sparkSession, path)


def _print_location(spark: SparkSession, path: str) -> None:
    """Print an output's current data paths so that external tools can read the files directly."""
    output = VersionedFolder(spark, path)
    print(*output.locations(output.published()))


_STRICT = _option(
    "--strict", action="store_true", help="fail on a bad line instead of skipping it"
)
_METRIC = _option(
    "--metric", choices=[metric.value for metric in Metric], default=Metric.PEARSON
)
_NEIGHBORS = _option(
    "-k",
    type=_parse_count,
    default=0,
    help="neighbours to keep (default: 0, all of them)",
)
_ITEM_BASED = _option(
    "--item-based", action="store_true", help="exchange users and items"
)
_EXPANSIONS = _option(
    "--expansions",
    type=_parse_count,
    default=0,
    help="rounds of densifying the graph (default: 0)",
)
_BUCKETS = _option(
    "--buckets",
    type=int,
    help="tasks that will score a batch (default: by the size of the model)",
)
_LIST_LENGTH = _option(
    "-n", type=_parse_count, default=10, help="the length of each list (default: 10)"
)
_INPUTS = _option("inputs", nargs="+", type=_parse_named_path, metavar="NAME=PATH")
_INTERVAL = _option(
    "--interval", help="keep running, with a batch this often, such as '1 minute'"
)


@_register_command(
    "evaluate",
    _path_arguments("training", "test"),
    _METRIC,
    _NEIGHBORS,
    _EXPANSIONS,
    _ITEM_BASED,
    _add_layout_options,
    _STRICT,
)
def _evaluate(spark: SparkSession, args: Namespace) -> None:
    """Evaluate a neighbourhood model and its baseline on rating files and print their errors."""
    model_params = args.metric, args.k, args.item_based
    evaluate_files(
        spark,
        args.training,
        args.test,
        *model_params,
        _build_layout(args),
        args.strict,
        args.expansions,
    )


@_register_command(
    "compare-expansions",
    _path_arguments("training", "test"),
    _METRIC,
    _NEIGHBORS,
    _EXPANSIONS,
    _add_layout_options,
    _STRICT,
)
def _compare_expansions(spark: SparkSession, args: Namespace) -> None:
    """Print the coverage and error of user-based and item-based models after each expansion round."""
    model_params = args.metric, args.k, args.expansions
    evaluate_expansions(
        spark, args.training, args.test, *model_params, _build_layout(args), args.strict
    )


@_register_command(
    "cross-domain",
    _path_arguments("source", "target", "test", "output"),
    _add_domain_options,
    _NEIGHBORS,
    _add_layout_options,
    _STRICT,
)
def _cross_domain(spark: SparkSession, args: Namespace) -> None:
    """Predict a target domain's test ratings using ratings transferred from a source domain."""
    rules = _build_domain_rule(
        args.source_ids, args.source_prefixes
    ), _build_domain_rule(args.target_ids, args.target_prefixes)
    paths = args.source, args.target, args.test, args.output
    predict_across_files(
        spark, *paths, *rules, args.k, _build_layout(args), args.strict
    )
    _print_location(spark, args.output)


@_register_command(
    "cross-domain-lists", _path_arguments("source", "target", "output"), _LIST_LENGTH
)
def _cross_domain_lists(spark: SparkSession, args: Namespace) -> None:
    """Publish target product recommendations for each customer, using the rating tables of both domains."""
    publish_target_lists(
        _read(spark, args.source), _read(spark, args.target), args.output, args.n
    )
    _print_location(spark, args.output)


@_register_command(
    "cross-domain-rules",
    _path_arguments("source", "target", "output"),
    _option("--min-support", type=_parse_count, default=5),
    _option(
        "--min-confidence",
        type=Fraction,
        default=Fraction(1, 2),
        help="such as 0.6 or 2/3 (default: 1/2)",
    ),
)
def _cross_domain_rules(spark: SparkSession, args: Namespace) -> None:
    """Publish association rules from sets of liked source products to a liked target product."""
    domain_ratings = _read(spark, args.source), _read(spark, args.target)
    publish_rules(*domain_ratings, args.output, args.min_support, args.min_confidence)
    _print_location(spark, args.output)


@_register_command(
    "offers",
    _path_arguments("ratings", "output"),
    _option(
        "--per-user", type=_parse_count, default=3, help="the most offers to one user"
    ),
    _option(
        "--per-item", type=_parse_count, default=5, help="the most offers of one item"
    ),
)
def _offers(spark: SparkSession, args: Namespace) -> None:
    """Publish offers that allocate limited inventory to users by predicted preference."""
    publish_offers(
        _read(spark, args.ratings), args.output, args.per_user, args.per_item
    )
    _print_location(spark, args.output)


@_register_command("significance", _path_arguments("training", "test"))
def _significance(spark: SparkSession, args: Namespace) -> None:
    """Print a 95-percent confidence interval for the difference in error between each pair of models."""
    compare_with_confidence(
        _read(spark, args.training), _read(spark, args.test), COMPARED_MODELS
    ).show()


@_register_command(
    "load", _path_arguments("table"), _INPUTS, _add_layout_options, _STRICT
)
def _load(spark: SparkSession, args: Namespace) -> None:
    """Load rating files into a typed table."""
    load_into_table(
        spark, dict(args.inputs), args.table, _build_layout(args), args.strict
    )
    _print_location(spark, args.table)


@_register_command("quarantine", _path_arguments("table"), _INPUTS, _add_layout_options)
def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Write invalid lines from rating files to a quarantine table, with their rejection reasons."""
    lines = labeled_union(
        "folder", {name: read_lines(spark, path) for name, path in args.inputs}
    )
    quarantine_bad_lines(lines, args.table, _build_layout(args))


@_register_command(
    "split",
    _path_arguments("events", "output"),
    _option("--one-in", type=_parse_count, default=5),
)
def _split(spark: SparkSession, args: Namespace) -> None:
    """Split an event log into training and test files, holding out each user's latest ratings."""
    for name, path in write_time_split(
        _read(spark, args.events), args.output, args.one_in
    ).items():
        print(f"{name}: {path}")


@_register_command(
    "core",
    _path_arguments("events", "output"),
    _option("--min-per-user", type=_parse_count, default=5),
    _option("--min-per-item", type=_parse_count, default=5),
)
def _core(spark: SparkSession, args: Namespace) -> None:
    """Write the k-core of the current ratings (minimum counts per user and item) as a training file."""
    print(
        write_dense_core(
            _read(spark, args.events), args.output, args.min_per_user, args.min_per_item
        )
    )


@_register_command("encode", _path_arguments("ratings", "folder"))
def _encode(spark: SparkSession, args: Namespace) -> None:
    """Write a rating file with string keys encoded as integer ids, extending the dictionaries in the folder."""
    print(KeyEncoder(spark, args.folder).write_ratings(_read(spark, args.ratings)))


@_register_command(
    "neighbors", _path_arguments("ratings", "output"), _METRIC, _NEIGHBORS, _ITEM_BASED
)
def _neighbors(spark: SparkSession, args: Namespace) -> None:
    """Publish each user's most similar users, or each item's most similar items."""
    ratings = _read(spark, args.ratings)
    _publish(
        top_k_neighbors(
            swap_roles(ratings) if args.item_based else ratings, args.metric, args.k
        ),
        args.output,
    )


@_register_command(
    "expand",
    _path_arguments("edges", "output"),
    _option("--iterations", type=int, default=1),
)
def _expand(spark: SparkSession, args: Namespace) -> None:
    """Densify a similarity graph through shared neighbours, resuming an earlier run if possible."""
    expand_to_table(_read(spark, args.edges), args.iterations, args.output)
    _print_location(spark, args.output)


@_register_command(
    "train",
    _path_arguments("ratings", "model"),
    _METRIC,
    _NEIGHBORS,
    _ITEM_BASED,
    _EXPANSIONS,
    _BUCKETS,
)
def _train(spark: SparkSession, args: Namespace) -> None:
    """Fit a neighbourhood model and save it."""
    estimator = Neighborhood(args.metric, args.k, args.item_based, args.expansions)
    estimator.fit(_read(spark, args.ratings)).save(args.model, args.buckets)


@_register_command("retrain", _path_arguments("ratings", "events", "folder"))
def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Retrain with an event log, and promote the new model to FOLDER/model only if it outperforms the current one."""
    retrain_and_promote(
        _read(spark, args.ratings), _read(spark, args.events), args.folder
    ).show()


@_register_command("score", _path_arguments("model", "cases", "output"))
def _score(spark: SparkSession, args: Namespace) -> None:
    """Publish a saved model's predictions for held-out ratings."""
    predictions = NeighborhoodModel.load(spark, args.model).predict(
        _read(spark, args.cases)
    )
    _publish(predictions.select(*PREDICTION_COLUMNS, "fallback"), args.output)


@_register_command(
    "recommend",
    _path_arguments("ratings", "output"),
    _option("--method", choices=_RECOMMENDERS, default="items"),
    _LIST_LENGTH,
)
def _recommend(spark: SparkSession, args: Namespace) -> None:
    """Publish top-N recommendations of unrated items for each user."""
    _publish(
        _RECOMMENDERS[args.method](_read(spark, args.ratings), args.n), args.output
    )


@_register_command(
    "upsert",
    _path_arguments("table", "events"),
    _option("--seed", help="ratings to start the table from"),
)
def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of rating events into a stored matrix."""
    store = RatingStore(spark, args.table)
    if args.seed:
        store.seed(_read(spark, args.seed))
    store.merge(_read(spark, args.events))


@_register_command(
    "refresh-graph",
    _path_arguments("graph", "ratings"),
    _option("--changed", help="the ratings that are new or gone"),
)
def _refresh_graph(spark: SparkSession, args: Namespace) -> None:
    """Build a stored Pearson graph, or incrementally update the edges of users whose ratings changed."""
    store = PearsonGraphStore(spark, args.graph)
    ratings = _read(spark, args.ratings)
    if args.changed:
        store.refresh(ratings, _read(spark, args.changed))
    else:
        store.build(ratings)


@_register_command(
    "stream-files", _path_arguments("landing", "folder"), _add_layout_options, _INTERVAL
)
def _stream_files(spark: SparkSession, args: Namespace) -> None:
    """Ingest rating files as they arrive in a landing directory."""
    ingest_lines(
        watch_lines(spark, args.landing),
        args.folder,
        _build_layout(args),
        args.interval,
    ).finish()


@_register_command(
    "stream-events",
    _option("table", choices=_EVENT_TABLES),
    _path_arguments("events", "folder"),
    _INTERVAL,
)
def _stream_events(spark: SparkSession, args: Namespace) -> None:
    """Update a table from a stream of rating event files."""
    events = read_table_stream(spark, args.events, "rating_events")
    _EVENT_TABLES[args.table](events, args.folder, interval=args.interval).finish()


@_register_command(
    "stream-predictions", _path_arguments("model", "events", "folder"), _INTERVAL
)
def _stream_predictions(spark: SparkSession, args: Namespace) -> None:
    """Log a saved model's prediction for each incoming rating."""
    events = read_table_stream(spark, args.events, "rating_events")
    log_predictions(
        events, NeighborhoodModel.load(spark, args.model), args.folder, args.interval
    ).finish()


@_register_command(
    "stream-errors", _path_arguments("training", "events", "folder"), _INTERVAL
)
def _stream_errors(spark: SparkSession, args: Namespace) -> None:
    """Report the daily error on incoming ratings, using the training means as predictions."""
    events = read_table_stream(spark, args.events, "rating_events")
    report_daily_errors(
        events, _read(spark, args.training), args.folder, args.interval
    ).finish()


@_register_command(
    "stream-profile",
    _path_arguments("matches", "source", "target", "folder"),
    _INTERVAL,
)
def _stream_profile(spark: SparkSession, args: Namespace) -> None:
    """Update the enriched target matrix from the source and target rating streams."""
    source = read_table_stream(spark, args.source, "source_ratings")
    target = read_table_stream(spark, args.target, "target_ratings")
    maintain_target_profile(
        source, target, _read(spark, args.matches), args.folder, args.interval
    ).finish()


@_register_command(
    "export",
    _path_arguments("table", "output"),
    _option("--format", default="parquet", help="any that Spark writes"),
)
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the current snapshot of a published table to a new directory as plain files."""
    open_table(spark, args.table).read().write.format(args.format).save(args.output)


@_register_command("versions", _path_arguments("output"))
def _versions(spark: SparkSession, args: Namespace) -> None:
    """List an output's current and superseded data directories. Superseded ones may be deleted."""
    output = VersionedFolder(spark, args.output)
    for state, paths in (
        ("current", output.locations(output.published())),
        ("superseded", output.superseded()),
    ):
        for path in paths:
            print(f"{state}\t{path}")


@_register_command(
    "query",
    _option("name", choices=QUERIES, metavar="name", help="one of: %(choices)s"),
    _path_arguments("data_dir"),
    _option(
        "--output",
        help="publish the result as a table here instead of showing its first rows",
    ),
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on the tables of a dataset."""
    query = QUERIES[args.name]
    result = query.run(spark, args.data_dir)
    if args.output:
        _publish(result, args.output)
    else:
        print(query.summary)
        result.show()

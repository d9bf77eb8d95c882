"""SQL fragments for the query definitions. Relations are parenthesized so they can be used in a FROM clause."""

from __future__ import annotations

INTEGER = "[+-]?[0-9]+"
DECIMAL = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def is_id(field: str) -> str:
    return f"(regexp_full_match({field}, '{INTEGER}') AND try_cast({field} AS BIGINT) IS NOT NULL)"


def is_rating(field: str) -> str:
    return f"(regexp_full_match({field}, '{DECIMAL}') AND coalesce(isfinite(try_cast({field} AS DOUBLE)), false))"


def valid_lines(folder: str) -> str:
    return f"""(
        SELECT try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS item_id,
               try_cast(f[3] AS DOUBLE) AS rating
        FROM (SELECT string_split(line, chr(9)) AS f FROM rating_lines WHERE folder = '{folder}')
        WHERE {is_id("f[1]")} AND {is_id("f[2]")} AND {is_rating("f[3]")})"""


def usable(table: str, user_col: str = "user_id", item_col: str = "item_id") -> str:
    """Select rows with non-null IDs and a finite rating, aliasing the ID columns to ``user_id`` and ``item_id``."""
    return f"""(
        SELECT t.{user_col} AS user_id, t.{item_col} AS item_id, t.* EXCLUDE ({user_col}, {item_col}) FROM {table} t
        WHERE t.{user_col} IS NOT NULL AND t.{item_col} IS NOT NULL AND isfinite(t.rating))"""


def swapped(relation: str) -> str:
    return f"(SELECT t.* REPLACE (t.item_id AS user_id, t.user_id AS item_id) FROM {relation} t)"


def means(ratings: str, key: str) -> str:
    return f"(SELECT {key}, count(*) AS n, avg(rating) AS mean FROM {ratings} GROUP BY {key})"


def centered(ratings: str, key: str | None) -> str:
    """Add column ``x``: the rating mean-centered by ``key``, or the raw rating if ``key`` is None."""
    mean = f"avg(rating) OVER (PARTITION BY {key})" if key else "0"
    return f"(SELECT *, rating - {mean} AS x FROM {ratings})"


def graph(ratings: str) -> str:
    """Build the user similarity graph (``src, dst, overlap, cosine, sim``) from a relation with column ``x``."""
    return f"""(
        WITH cells AS {ratings}
        SELECT a.user_id AS src, b.user_id AS dst, count(DISTINCT a.item_id) AS overlap,
               sum(a.x * b.x) / sqrt(sum(a.x * a.x) * sum(b.x * b.x)) AS cosine, round(cosine, 9) AS sim
        FROM cells a JOIN cells b ON a.item_id = b.item_id AND a.user_id <> b.user_id
        GROUP BY a.user_id, b.user_id HAVING sum(a.x * a.x) * sum(b.x * b.x) > 0)"""


def top(relation: str, key: str, order_by: str, n: int) -> str:
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order_by})::INTEGER AS rank FROM {relation}
        QUALIFY rank <= {n})"""


def top_edges(edges: str, k: int) -> str:
    return top(edges, "src", "sim DESC, dst", k) if k else edges


def two_hop_candidates(edges: str) -> str:
    return f"""(
        WITH spokes AS (FROM {edges})
        SELECT a.src AS hub, a.dst AS src, b.dst AS dst, a.sim * b.sim AS sim
        FROM spokes a JOIN spokes b ON a.src = b.src AND a.dst <> b.dst)"""


def expand_graph(edges: str) -> str:
    return f"""(
        WITH known AS (FROM {edges})
        SELECT src, dst, max(sim) AS sim
        FROM (SELECT src, dst, sim FROM known UNION ALL SELECT src, dst, sim FROM {two_hop_candidates("known")})
        GROUP BY src, dst)"""


def round_to_stars(expr: str) -> str:
    return f"least(5, greatest(1, floor(round({expr}, 9) + 0.5)))"


def scores(ratings: str, cases: str, edges: str) -> str:
    """Compute the weighted mean ``score`` for each case whose item was rated by a neighbor with non-zero similarity."""
    return f"""(
        SELECT c.user_id, c.item_id, sum(e.sim * r.x) / sum(abs(e.sim)) AS score
        FROM (SELECT DISTINCT user_id, item_id FROM {cases}) c
        JOIN {ratings} r ON r.item_id = c.item_id
        JOIN {edges} e ON e.src = r.user_id AND e.dst = c.user_id
        WHERE e.sim <> 0 GROUP BY c.user_id, c.item_id)"""


def predictions(
    training: str,
    cases: str,
    center_on: str | None = "user_id",
    edges: str | None = None,
) -> str:
    """Add ``actual, baseline, score, prediction, fallback`` to ``cases``. ``edges`` defaults to the full graph."""
    ratings = centered(training, center_on)
    key = center_on or "user_id"
    prediction_expr = round_to_stars("mean + score") if center_on else "round(score, 9)"
    return f"""(
        SELECT c.*, c.rating AS actual, mean AS baseline, score, score IS NULL AS fallback,
               CASE WHEN score IS NULL THEN mean ELSE {prediction_expr} END AS prediction
        FROM {cases} c JOIN {means(training, key)} m ON m.{key} = c.{key}
        LEFT JOIN {scores(ratings, cases, edges or graph(ratings))} s
            ON s.user_id = c.user_id AND s.item_id = c.item_id)"""


def item_based_predictions(training: str, cases: str) -> str:
    return swapped(predictions(swapped(training), swapped(cases)))


def error_metrics(scored: str) -> str:
    return f"""(
        SELECT count(*) AS cases, count(*) FILTER (fallback) AS fallbacks,
               avg(abs(baseline - actual)) AS baseline_mae, avg(abs(prediction - actual)) AS model_mae
        FROM {scored})"""


TRAINING = usable("train_ratings")
TEST_RATINGS = usable("test_ratings")
PEARSON_GRAPH = graph(centered(TRAINING, "user_id"))
PROFILE_ENTRIES = usable(
    "(SELECT user_id, unnest(ratings, recursive := true) FROM profile_exports)"
)

SUPPLIED_GRAPH = """(
    SELECT src, dst, max(sim) AS sim FROM neighbor_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND isfinite(sim) GROUP BY src, dst)"""

DISTINCT_EVENTS = "(SELECT DISTINCT event_id, user_id, item_id, rating, event_time FROM rating_events)"
LATEST_EVENTS = f"""(
    FROM {DISTINCT_EVENTS} WHERE user_id IS NOT NULL AND item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY event_time DESC, event_id DESC) = 1)"""
CURRENT_RATINGS = usable(LATEST_EVENTS)
EVENT_DAY = "make_timestamp(epoch_us(event_time))::DATE"

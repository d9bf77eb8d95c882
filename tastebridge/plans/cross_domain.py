"""Queries for cross-domain similarity and rating transfer from a source domain to a target domain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebridge.functions.numeric import quantize
from tastebridge.jobs.campaigns import publish_rules
from tastebridge.jobs.transfer import (
    predict_across_files,
    publish_target_lists,
    store_target_profile,
)
from tastebridge.models.transfer import predict_with_transfer, transfer_gain
from tastebridge.operators import cross_domain
from tastebridge.operators.audits import domain_overlap
from tastebridge.operators.cross_domain import CrossDomainGraph, has_prefix
from tastebridge.plans import sql
from tastebridge.plans.inputs import read_domains, get_line_file_paths
from tastebridge.sources.dataset import read_table
from tastebridge.sources.scratch import create_scratch_folder

# The SQL below uses a transposed matrix: user_id holds product IDs and item_id holds customer IDs.
_SOURCE, _TARGET, _TESTS = (
    sql.usable(table, "product_id", "customer_id")
    for table in ("source_ratings", "target_ratings", "target_tests")
)
_SHOP = sql.usable("shop_ratings", "product_code", "customer_key")


def _pooled_sql(source: str, target: str) -> str:
    return f"""(
        SELECT 'source' AS domain, * FROM {sql.centered(source, "user_id")}
        UNION ALL SELECT 'target', * FROM {sql.centered(target, "user_id")})"""


def _links_sql(source: str, target: str, centered_ratings: str | None = None) -> str:
    return f"""(
        SELECT src AS source_id, dst AS target_id, sim AS link
        FROM {sql.expand_graph(sql.graph(centered_ratings or _pooled_sql(source, target)))}
        WHERE src IN (SELECT user_id FROM {source}) AND dst IN (SELECT user_id FROM {target}))"""


def _matches_sql(links: str) -> str:
    return f"(SELECT source_id, target_id, link FROM {sql.top(links, 'source_id', 'link DESC, target_id', 1)})"


def _transfers_sql(source: str, target: str) -> str:
    return f"""(
        SELECT source_id, target_id, item_id AS customer_id, rating
        FROM {source} JOIN {_matches_sql(_links_sql(source, target))} ON source_id = user_id)"""


def _enriched_sql(source: str, target: str) -> str:
    return f"""(
        FROM (SELECT user_id AS product_id, item_id AS customer_id, rating, false AS transferred FROM {target}
              UNION ALL SELECT target_id, customer_id, rating, true FROM {_transfers_sql(source, target)})
        QUALIFY row_number() OVER (PARTITION BY product_id, customer_id ORDER BY transferred, rating DESC) = 1)"""


def _predictions_sql(matrix: str, held_out: str) -> str:
    return f"""(
        SELECT user_id AS product_id, item_id AS customer_id, prediction, actual
        FROM {sql.item_based_predictions(sql.usable(matrix, "product_id", "customer_id"), held_out)})"""


def combine_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both domains, mean-centring ratings by product within each domain."""
    return cross_domain.combine_domains(*read_domains(spark, data_dir)).withColumn(
        "residual", quantize(F.col("residual"))
    )


COMBINE_DOMAINS_SQL = f"""
    SELECT domain, user_id AS product_id, item_id AS customer_id, rating, round(x, 9) AS residual
    FROM {_pooled_sql(_SOURCE, _TARGET)}"""


def cross_domain_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute direct and two-hop similarities from source products to target products."""
    return cross_domain.compute_cross_domain_links(*read_domains(spark, data_dir))


CROSS_DOMAIN_SIMILARITY_SQL = f"SELECT * FROM {_links_sql(_SOURCE, _TARGET)}"


def best_target_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most similar target product for each source product."""
    return CrossDomainGraph.between(*read_domains(spark, data_dir)).best_matches()


BEST_TARGET_MATCH_SQL = f"SELECT * FROM {_matches_sql(_links_sql(_SOURCE, _TARGET))}"


def transfer_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy each source rating to the best-matching target product."""
    source = read_table(spark, data_dir, "source_ratings")
    return cross_domain.transfer_ratings(source, best_target_match(spark, data_dir))


TRANSFER_RATINGS_SQL = f"SELECT * FROM {_transfers_sql(_SOURCE, _TARGET)}"


def merge_target_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the target ratings, insert transferred ratings for missing keys, and return the merged table."""
    return store_target_profile(
        *read_domains(spark, data_dir),
        create_scratch_folder(spark, "target-profile").path,
    )


MERGE_TARGET_PROFILE_SQL = f"SELECT * FROM {_enriched_sql(_SOURCE, _TARGET)}"


def match_by_key_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match films to books in ``shop_ratings``, assigning domains by product code prefix. Sets belong to both."""
    ratings = read_table(spark, data_dir, "shop_ratings").toDF(
        "product_id", "customer_id", "rating"
    )
    graph = CrossDomainGraph.within(
        ratings, has_prefix("FILM-", "SET-"), has_prefix("BOOK-", "SET-")
    )
    return graph.best_matches().toDF("source_code", "target_code", "link")


MATCH_BY_KEY_RULE_SQL = f"""
    WITH films AS (FROM {_SHOP} WHERE user_id LIKE 'FILM-%' OR user_id LIKE 'SET-%'),
         books AS (FROM {_SHOP} WHERE user_id LIKE 'BOOK-%' OR user_id LIKE 'SET-%')
    SELECT source_id AS source_code, target_id AS target_code, link
    FROM {_matches_sql(_links_sql("films", "books", sql.centered(_SHOP, "user_id")))}"""


def cross_domain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out target ratings from the target matrix enriched with transferred ratings."""
    return predict_with_transfer(
        *read_domains(spark, data_dir), read_table(spark, data_dir, "target_tests")
    )


CROSS_DOMAIN_PREDICTIONS_SQL = f"""
    WITH enriched AS {_enriched_sql(_SOURCE, _TARGET)} SELECT * FROM {_predictions_sql("enriched", _TESTS)}"""


def cross_domain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transfer job on the rating files and return the stored predictions."""
    input_paths = get_line_file_paths(
        spark, data_dir, "source", "target", "target_test"
    )
    return predict_across_files(
        spark, *input_paths, create_scratch_folder(spark, "predictions").path
    )


CROSS_DOMAIN_JOB_SQL = f"""
    WITH enriched AS {_enriched_sql(sql.valid_lines("source"), sql.valid_lines("target"))}
    SELECT * FROM {_predictions_sql("enriched", sql.valid_lines("target_test"))}"""


def transfer_gain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage and MAE on the held-out target ratings, with and without rating transfer."""
    return transfer_gain(
        *read_domains(spark, data_dir), read_table(spark, data_dir, "target_tests")
    )


TRANSFER_GAIN_REPORT_SQL = f"""
    WITH enriched AS {_enriched_sql(_SOURCE, _TARGET)},
         with_transfer AS {_predictions_sql("enriched", _TESTS)},
         target_only AS {_predictions_sql("(FROM enriched WHERE NOT transferred)", _TESTS)},
         shared AS (SELECT customer_id FROM with_transfer INTERSECT SELECT customer_id FROM target_only)
    """ + " UNION ALL ".join(
    f"""SELECT '{model}' AS model, count(*) AS cases, avg(abs(prediction - actual)) AS mae,
               avg(abs(prediction - actual)) FILTER (customer_id IN (FROM shared)) AS shared_mae
        FROM {model}"""
    for model in ("with_transfer", "target_only")
)


def cross_domain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top 10 target products for each customer, scored on the enriched target matrix."""
    return publish_target_lists(
        *read_domains(spark, data_dir), create_scratch_folder(spark, "lists").path, n=10
    )


CROSS_DOMAIN_RECOMMENDATIONS_SQL = f"""
    WITH enriched AS {_enriched_sql(_SOURCE, _TARGET)},
         deviations AS {sql.centered(sql.usable("enriched", "customer_id", "product_id"), "user_id")},
         scored AS (
             SELECT e.dst AS customer_id, r.item_id AS product_id,
                    round(m.mean + sum(e.sim * r.x) / sum(abs(e.sim)), 9) AS score
             FROM {sql.graph("(FROM deviations)")} e JOIN deviations r ON r.user_id = e.src
             JOIN {sql.means("deviations", "user_id")} m ON m.user_id = e.dst
             WHERE e.sim <> 0 GROUP BY e.dst, r.item_id, m.mean),
         unrated AS (
             SELECT customer_id, product_id, score, coalesce(transferred, false) AS transferred
             FROM scored LEFT JOIN enriched USING (customer_id, product_id)
             ANTI JOIN {_pooled_sql(_SOURCE, _TARGET)} ON user_id = product_id AND item_id = customer_id)
    SELECT * FROM {sql.top("unrated", "customer_id", "score DESC, product_id", 10)}"""


def cold_start_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 5 target products for each customer with ratings only in the source domain."""
    return cross_domain.cold_start_recommendations(
        *read_domains(spark, data_dir), links=5, n=5
    )


COLD_START_RECOMMENDATIONS_SQL = f"""
    WITH positive AS (FROM {_links_sql(_SOURCE, _TARGET)} WHERE link > 0),
         rated AS (
             SELECT user_id AS product_id, item_id AS customer_id, max(rating) AS rating FROM {_SOURCE}
             WHERE item_id NOT IN (SELECT item_id FROM {_TARGET}) GROUP BY ALL),
         scored AS (
             SELECT customer_id, target_id AS product_id, round(sum(link), 9) AS score
             FROM rated JOIN {sql.top("positive", "source_id", "link DESC, target_id", 5)} ON source_id = product_id
             WHERE rating >= 4 GROUP BY customer_id, target_id),
         unrated AS (FROM scored ANTI JOIN rated USING (customer_id, product_id))
    SELECT * FROM {sql.top("unrated", "customer_id", "score DESC, product_id", 5)}"""


def cross_domain_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish association rules from sets of liked source products to a liked target product.

    Each rule requires a support of at least 5 customers and a confidence of at least 0.5.
    """
    return publish_rules(
        *read_domains(spark, data_dir), create_scratch_folder(spark, "rules").path
    )


CROSS_DOMAIN_RULES_SQL = f"""
    WITH RECURSIVE
        likes AS (SELECT user_id AS id, list(DISTINCT item_id) AS likers FROM {_SOURCE} WHERE rating >= 4 GROUP BY id),
        wishes AS (
            SELECT user_id AS target_id, list(DISTINCT item_id) AS wishers FROM {_TARGET} WHERE rating >= 4 GROUP BY 1),
        grown(source_ids, target_id, members, supporters) AS (
            SELECT [id], target_id, likers, list_intersect(likers, wishers) AS shared
            FROM likes JOIN wishes ON id <> target_id WHERE len(shared) >= 5
            UNION ALL
            SELECT list_append(source_ids, id), target_id, list_intersect(members, likers),
                   list_intersect(supporters, likers) AS shared
            FROM grown JOIN likes ON id > source_ids[-1] AND id <> target_id WHERE len(shared) >= 5),
        rules AS (SELECT source_ids, target_id, len(members) AS fans, len(supporters) AS support FROM grown)
    SELECT source_ids, target_id, fans, support, support / fans AS confidence,
           confidence * (SELECT count(DISTINCT item_id) FROM {_pooled_sql(_SOURCE, _TARGET)}) / len(wishers) AS lift
    FROM rules r JOIN wishes USING (target_id)
    WHERE 2 * support >= fans AND NOT EXISTS (
        FROM rules part
        WHERE part.target_id = r.target_id AND len(part.source_ids) < len(r.source_ids)
          AND list_has_all(r.source_ids, part.source_ids) AND part.support * r.fans >= r.support * part.fans)"""


def domain_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer and product overlap between the domains to assess whether transfer is feasible."""
    return domain_overlap(*read_domains(spark, data_dir))


DOMAIN_OVERLAP_REPORT_SQL = f"""
    WITH marked AS (
        SELECT *, count(DISTINCT domain) OVER (PARTITION BY item_id) = 2 AS bridged FROM {_pooled_sql(_SOURCE, _TARGET)})
    """ + " UNION ALL ".join(
    f"""SELECT '{entity}' AS entity, presence, count(DISTINCT {key}) AS ids,
               count(*) FILTER (domain = 'source') AS source_rows, count(*) FILTER (domain = 'target') AS target_rows,
               count(*) FILTER (bridged) AS bridged_rows
        FROM (SELECT *, if(count(DISTINCT domain) OVER (PARTITION BY {key}) = 2, 'both', domain) AS presence
              FROM marked)
        GROUP BY presence"""
    for entity, key in {"customer": "item_id", "product": "user_id"}.items()
)


def domain_reach_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop count from each source product to the nearest target product."""
    return cross_domain.hops_to_target(*read_domains(spark, data_dir))


def strongest_target_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match source products to target products by the strongest positive-similarity path of any length."""
    return cross_domain.strongest_paths_to_target(
        *read_domains(spark, data_dir), min_overlap=2
    )

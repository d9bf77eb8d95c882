import random
from collections import defaultdict
from itertools import groupby

import pytest

from tastebridge.jobs.transfer import store_target_profile
from tastebridge.models.transfer import predict_with_transfer, recommend_with_transfer
from tastebridge.operators import cross_domain, expansion, similarity
from tastebridge.operators.cross_domain import (
    CrossDomainGraph,
    compute_cross_domain_links,
    combine_domains,
    hops_to_target,
    build_pooled_matrix,
)
from tastebridge.operators.paths import strongest_paths
from tastebridge.operators.similarity import similar_pairs
from tastebridge.plans.cross_domain import domain_reach_hops, strongest_target_path
from tastebridge.plans.inputs import read_domains
from tests.dense_model import DenseModel
from tests.samples import (
    SOURCE,
    TARGET,
    TARGET_CASES,
    TARGET_PREDICTIONS,
    INVALID_RATINGS,
    skewed_rows,
)
from tests.support import (
    EDGES,
    PRODUCT_RATINGS,
    assert_rows,
    make_df,
    collect_sorted_rows,
)


def make_product_ratings_df(rows):
    return make_df(rows, PRODUCT_RATINGS)


def test_shared_product_is_mean_centered_per_domain():
    combined = combine_domains(
        make_product_ratings_df([(1, 1, 1), (1, 2, 3)]),
        make_product_ratings_df([(1, 1, 5)]),
    )
    assert_rows(
        combined,
        [("source", 1, 1, 1, -1), ("source", 1, 2, 3, 1), ("target", 1, 1, 5, 0)],
    )


def test_links_use_direct_or_two_hop_paths():
    similarities_by_source = {
        1: (0.832050, -0.684737, -0.320019),
        2: (0.820729, -0.986394, -0.820729),
    }
    expected = [
        (source, target, sim)
        for source, sims in similarities_by_source.items()
        for target, sim in enumerate(sims, 1001)
    ]
    assert_rows(
        compute_cross_domain_links(
            make_product_ratings_df(SOURCE + INVALID_RATINGS),
            make_product_ratings_df(TARGET),
        ),
        expected,
    )


def test_best_matches_apply_domain_predicates_and_allow_negative_similarity():
    graph = CrossDomainGraph.between(
        make_product_ratings_df(SOURCE),
        make_product_ratings_df(TARGET),
        lambda id: id == 1,
        lambda id: id > 1001,
    )
    assert_rows(graph.best_matches(), [(1, 1003, -0.320019)])


def test_best_matches_exclude_self_and_break_ties_by_lowest_target_id():
    identical_ratings = [
        (product, customer, customer) for product in (1, 2, 3) for customer in (1, 5)
    ]
    assert_rows(
        CrossDomainGraph.between(
            make_product_ratings_df(identical_ratings[:2]),
            make_product_ratings_df(identical_ratings),
        ).best_matches(),
        [(1, 2, 1)],
    )


@pytest.mark.parametrize(
    ("seed", "repeats", "customers"), [(7, 1, 1), (8, 4, 1), (9, 1, 2), (10, 2, 3)]
)
def test_strongest_links_match_brute_force_with_hot_customers(
    seed, repeats, customers, tiny_tiles, monkeypatch
):
    monkeypatch.setattr(similarity, "anchors_for_ranking", lambda matrix: customers)
    rng = random.Random(seed)
    hot_customers = list(range(-customers, 0)) * repeats

    def make_ratings(products):
        hot_rows = [
            (product, customer, rng.uniform(1, 5))
            for product in products
            for customer in hot_customers
        ]
        return make_product_ratings_df(
            skewed_rows(rng, 60, products, range(25)) + hot_rows
        )

    source = make_ratings(range(20))
    target = make_ratings(range(17, 36))
    links_by_source = defaultdict(list)
    for row in sorted(
        collect_sorted_rows(compute_cross_domain_links(source, target)),
        key=lambda row: (-row[2], row[1]),
    ):
        links_by_source[row[0]].append(row)
    domain_graph = CrossDomainGraph.between(source, target)
    assert (
        domain_graph.graph.anchors.selectExpr("max(size(anchors))").first()[0]
        == customers
    )
    expected = [
        (*row, rank)
        for rows in links_by_source.values()
        for rank, row in enumerate(rows[:3], 1)
    ]
    assert_rows(domain_graph.strongest_links(3), expected, tolerance=1e-12)


@pytest.mark.parametrize("k", [1, 3])
def test_pruning_weak_hubs_preserves_links_and_tie_breaking(k, monkeypatch):
    rng = random.Random(k)
    counts = {}
    original_leading_offers = expansion.leading_offers
    original_bounded_offers = expansion.bounded_offers
    source, target = (
        make_product_ratings_df(
            [
                (product, customer, rng.randint(1, 5))
                for product in ids
                for customer in rng.sample(range(25), 8)
            ]
        )
        for ids in (range(25), range(22, 45))
    )

    def spy_leading_offers(first_hops, *args):
        counts["visited"] = first_hops.count()
        return original_leading_offers(first_hops, *args)

    def spy_bounded_offers(first_hops, top_edges, lower_bounds):
        candidates = original_bounded_offers(first_hops, top_edges, lower_bounds)
        counts.update(
            hubs=first_hops.count(),
            paths=original_leading_offers(first_hops, top_edges).count(),
            formed=candidates.count(),
        )
        return candidates

    monkeypatch.setattr(expansion, "leading_offers", spy_leading_offers)
    monkeypatch.setattr(cross_domain, "bounded_offers", spy_bounded_offers)
    links = sorted(
        collect_sorted_rows(compute_cross_domain_links(source, target)),
        key=lambda row: (row[0], -row[2], row[1]),
    )
    links_by_source = groupby(links, lambda row: row[0])
    expected = [
        (*row, rank)
        for _, source_links in links_by_source
        for rank, row in zip(range(1, k + 1), source_links)
    ]
    assert_rows(
        CrossDomainGraph.between(source, target).strongest_links(k),
        expected,
        tolerance=0,
    )
    assert (
        counts["visited"] < counts["hubs"] / 2
        and 0 < counts["formed"] < counts["paths"] / 4
    )


def test_target_profile_prefers_observed_ratings_and_drops_stale_transfers_on_rerun(
    tmp_path,
):
    transferred_rows = [(1001, 12, 5, True), (1001, 15, 2, True), (1001, 16, 4, True)]
    # Inverting the ratings makes the source products match, and transfer their ratings to, a different target.
    inverted_source = [
        (product, customer, 6 - rating) for product, customer, rating in SOURCE
    ]
    stale_profile = store_target_profile(
        make_product_ratings_df(inverted_source),
        make_product_ratings_df(TARGET),
        tmp_path,
    )
    assert not stale_profile.filter("transferred AND product_id <> 1001").isEmpty()
    for _ in range(2):
        profile = store_target_profile(
            make_product_ratings_df(SOURCE), make_product_ratings_df(TARGET), tmp_path
        )
        assert_rows(profile, [(*row, False) for row in TARGET] + transferred_rows)


def test_transfer_predictions_match_expected_values():
    assert_rows(
        predict_with_transfer(
            make_product_ratings_df(SOURCE),
            make_product_ratings_df(TARGET),
            make_product_ratings_df(TARGET_CASES),
        ),
        TARGET_PREDICTIONS,
    )


def test_transfer_recommendations_match_brute_force_with_hot_customer():
    rng = random.Random(11)
    source, target = (
        [
            (product, customer, rng.randint(1, 5))
            for product in products
            for customer in (99, *rng.sample(range(30), 3))
        ]
        for products in (range(25), range(22, 50))
    )
    enriched = collect_sorted_rows(
        cross_domain.enrich_target(
            make_product_ratings_df(source), make_product_ratings_df(target)
        )
    )
    transferred_keys = {
        (customer, product)
        for product, customer, _, transferred in enriched
        if transferred
    }
    model = DenseModel(
        [(customer, product, rating) for product, customer, rating, _ in enriched]
    )
    recommendations = model.lists(
        [(customer, product) for product, customer, _ in source + target], 4
    )
    expected = [
        (*row[:3], row[:2] in transferred_keys, row[3]) for row in recommendations
    ]
    assert_rows(
        recommend_with_transfer(
            make_product_ratings_df(source), make_product_ratings_df(target), n=4
        ),
        expected,
        1e-9,
    )


def test_hop_counts_on_chain_graph():
    chain = [
        (product, customer, 3)
        for product in range(1, 5)
        for customer in (product, product + 1)
    ]
    source = [*chain, (50, 50, 3), (900, 60, 3), (7, 1, None)]
    target = [(901, 1, 3), (900, 1, 3)]
    expected = [(product, product, 900) for product in range(1, 5)] + [
        (50, None, None),
        (900, 0, 900),
    ]
    assert_rows(
        hops_to_target(
            make_product_ratings_df(source), make_product_ratings_df(target)
        ),
        expected,
    )


def test_hop_counts_match_reference_bfs(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    source, target = (
        [row[:2] for row in collect_sorted_rows(df.dropna())]
        for df in read_domains(spark, data_dir)
    )
    edges = {
        (a, b)
        for a, customer in source + target
        for b, other_customer in source + target
        if customer == other_customer
    }
    nearest = {product: (0, product) for product, _ in target}
    while frontier := [
        (nearest[a][0] + 1, nearest[a][1], b)
        for a, b in edges
        if a in nearest and b not in nearest
    ]:
        for hops, target_id, product in sorted(frontier):
            nearest.setdefault(product, (hops, target_id))
    expected = {(product, *nearest.get(product, (None, None))) for product, _ in source}
    assert_rows(domain_reach_hops(spark, data_dir), expected)


def test_strongest_paths_prefer_higher_strength_over_fewer_hops():
    edges = [
        (1, 100, 0.5),
        (1, 2, 0.9),
        (2, 1, 1),
        (2, 3, 1),
        (3, 2, 1),
        (3, 200, 0.8),
        (200, 100, 1),
        (8, 9, 1),
    ]
    actual = strongest_paths(
        make_df(edges, EDGES), make_df([(100,), (200,)], "goal BIGINT")
    )
    assert_rows(actual, [(1, 200, 0.72), (2, 200, 0.8), (3, 200, 0.8)])


def test_strongest_paths_match_reference_bellman_ford(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    source, target = read_domains(spark, data_dir)
    pairs = [
        row
        for row in collect_sorted_rows(
            similar_pairs(build_pooled_matrix(source, target))
        )
        if row[2] >= 2 and row[3] > 0
    ]
    target_ids = {row[0] for row in collect_sorted_rows(target.dropna())}
    strength = defaultdict(
        float, {(target_id, target_id): 1.0 for target_id in target_ids}
    )
    for _ in {node for row in pairs for node in row[:2]}:
        for a, b, _, sim in pairs:
            for target_id in target_ids:
                strength[a, target_id] = max(
                    strength[a, target_id], strength[b, target_id] * sim
                )
                strength[b, target_id] = max(
                    strength[b, target_id], strength[a, target_id] * sim
                )
    max_strength = {
        node: max(strength[node, target_id] for target_id in target_ids)
        for node, _ in list(strength)
        if node not in target_ids
    }

    actual = collect_sorted_rows(strongest_target_path(spark, data_dir))
    assert_rows(
        [(node, value) for node, _, value in actual],
        [item for item in max_strength.items() if item[1]],
        1e-12,
    )
    assert_rows(
        actual,
        [(node, target_id, strength[node, target_id]) for node, target_id, _ in actual],
        1e-12,
    )

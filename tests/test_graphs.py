import math
import random
from itertools import pairwise, permutations

import pytest

from tastebridge.jobs import expand as expand_job
from tastebridge.jobs.expand import expand_to_table
from tastebridge.operators import expansion
from tastebridge.operators.edges import clean_edges, top_k_edges
from tastebridge.operators.expansion import expand, expand_pruned, two_hop_similarity
from tastebridge.operators.paths import connected_components
from tastebridge.sources.tables import NotPublishedError, StoredTable, VersionedFolder
from tests.support import (
    EDGES,
    Stopped,
    assert_rows,
    make_df,
    symmetric_edges,
    stopping,
)

DIRECTED = [(1, 2, 1), (1, 3, 1), (2, 1, 2)]
DIRECTED_EXPANDED_ONCE = [*DIRECTED, (2, 3, 1), (3, 2, 1)]
DIRECTED_EXPANDED_TWICE = [
    (1, 2, 1),
    (1, 3, 2),
    (2, 1, 2),
    (2, 3, 1),
    (3, 1, 2),
    (3, 2, 1),
]


def test_clean_edges_keeps_self_loops_and_deduplicates_by_max_similarity():
    edges = [
        (1, 1, 0.5),
        (1, 2, -0.9),
        (1, 2, -0.1),
        (1, 2, math.nan),
        (1, 3, None),
        (None, 2, 1),
    ]
    assert_rows(clean_edges(make_df(edges, EDGES)), [(1, 1, 0.5), (1, 2, -0.1)])


def test_two_hop_similarity_pairs_outgoing_edges_of_hub():
    assert_rows(
        two_hop_similarity(make_df(DIRECTED, EDGES)), [(1, 2, 3, 1), (1, 3, 2, 1)]
    )


def test_expand_keeps_max_signed_similarity_per_pair():
    edges = make_df(
        symmetric_edges(
            {(1, 2): 0.9, (1, 3): -0.5, (1, 4): 0.1, (2, 4): 0.8, (3, 4): -0.6}
        ),
        EDGES,
    )
    expanded_once = {
        (1, 2): 0.9,
        (1, 3): -0.06,
        (1, 4): 0.72,
        (2, 3): -0.45,
        (2, 4): 0.8,
        (3, 4): -0.05,
    }
    assert_rows(expand(edges, 1), symmetric_edges(expanded_once))
    assert_rows(
        expand(edges, 2),
        symmetric_edges(
            expanded_once | {(1, 3): -0.036, (2, 3): -0.04, (3, 4): -0.0432}
        ),
    )


def reference_expansion(edges: dict[tuple, float]) -> dict[tuple, float]:
    """Run one brute-force expansion round over every pair of edges that share a source node."""
    graph = dict(edges)
    for ((hub, a), sim_a), ((other_hub, b), sim_b) in permutations(edges.items(), 2):
        if hub == other_hub:
            graph[a, b] = max(graph.get((a, b), -math.inf), sim_a * sim_b)
    return graph


@pytest.mark.parametrize(
    "weights", [(0.25, 0.5, 1), (-1.5, -0.5, 0, 0.5, 1)], ids=["settling", "signed"]
)
def test_incremental_expansion_matches_brute_force(weights, tiny_tiles, tmp_path):
    rng = random.Random(2)
    graph = {
        (rng.randrange(18), rng.randrange(18)): rng.choice(weights) for _ in range(40)
    }
    edges = make_df([(*endpoints, sim) for endpoints, sim in graph.items()], EDGES)
    for _ in range(4):
        graph = reference_expansion(graph)
    for expanded in (expand(edges, 4), expand_to_table(edges, 4, tmp_path)):
        assert_rows(
            expanded, [(*endpoints, sim) for endpoints, sim in graph.items()], 0
        )


def test_later_rounds_generate_fewer_paths_and_stop_at_convergence(monkeypatch):
    """The clique converges in one round and the separate nine-node chain in three."""
    path_counts = []
    original_merge = expansion._merged
    monkeypatch.setattr(
        expansion,
        "_merged",
        lambda edges, candidates: path_counts.append(candidates.count())
        or original_merge(edges, candidates),
    )
    clique = [(a, b, 0.5) for a, b in permutations(range(100, 112), 2)]
    chain = symmetric_edges(dict.fromkeys(pairwise(range(9)), 0.5))
    chain_closure = [(a, b, 0.5 ** abs(a - b)) for a, b in permutations(range(9), 2)]
    assert_rows(expand(make_df(clique + chain, EDGES), 50), clique + chain_closure, 0)
    assert len(path_counts) == 4 and max(path_counts[1:]) < path_counts[0] / 4


def test_pruned_expansion_matches_top_k_of_full_expansion():
    rng = random.Random(5)
    rows = [
        (rng.choice([0, rng.randrange(25)]), rng.randrange(25), rng.randint(-3, 3) / 2)
        for _ in range(120)
    ]
    edges = clean_edges(make_df(rows, EDGES))
    assert_rows(
        expand_pruned(edges, iterations=1, k=2),
        top_k_edges(expand(edges), 2),
        tolerance=0,
    )


def test_expand_job_resumes_from_last_completed_iteration(spark, tmp_path):
    edges = make_df(DIRECTED, EDGES)
    with stopping(VersionedFolder, "commit", after=1), pytest.raises(Stopped):
        expand_to_table(edges, 2, tmp_path)
    with pytest.raises(NotPublishedError):
        StoredTable(spark, tmp_path).read()
    with stopping(expand_job, "expansion_round", after=1):
        assert_rows(expand_to_table(edges, 2, tmp_path), DIRECTED_EXPANDED_TWICE)
        assert_rows(expand_to_table(edges, 2, tmp_path), DIRECTED_EXPANDED_TWICE)
        assert_rows(expand_to_table(edges, 1, tmp_path), DIRECTED_EXPANDED_ONCE)
        assert_rows(expand_to_table(edges, -1, tmp_path), DIRECTED)


def test_expand_job_ignores_checkpoints_from_different_input(tmp_path):
    expand_to_table(make_df([(7, 8, 1), (7, 9, 1)], EDGES), 2, tmp_path)
    assert_rows(
        expand_to_table(make_df(DIRECTED, EDGES), 2, tmp_path), DIRECTED_EXPANDED_TWICE
    )


def test_connected_components_of_long_chain_star_and_self_loop():
    chain = random.Random(6).sample(range(1000, 9000), 300)
    edges = (
        [(a, b, 1) for a, b in pairwise(chain)]
        + [(leaf, 50, 0) for leaf in range(10, 40)]
        + [(-7, -7, 1)]
    )
    components = [chain, [*range(10, 40), 50], [-7]]
    expected = [
        (node, min(component), len(component))
        for component in components
        for node in component
    ]
    assert_rows(connected_components(make_df(edges, EDGES)), expected)

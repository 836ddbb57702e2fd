from operator import itemgetter
from random import Random

import pytest

from tallyhouse.operators.assignment import assign_greedily
from tallyhouse.operators.components import connected_components
from tests.support.brute_force import greedy_match
from tests.support.compare import assert_same_rows


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = [f"n{i}" for i in range(300)] + ["\uffff", "😀"]
    Random(1).shuffle(chain)
    edges = [("chain", a, b) for a, b in zip(chain, chain[1:])]
    edges += [("hub", "n9", f"n{i}") for i in range(100, 250)] + [("hub", "x", "y")] * 2
    edges += [("hub", "alone", "alone")]
    edges_df = spark.createDataFrame(edges, "scope string, a string, b string")
    expected = [("chain", node, "n0") for node in chain] + [
        ("hub", node, "x") for node in "xy"
    ]
    expected += [("hub", f"n{i}", "n100") for i in (9, *range(100, 250))]
    components_df = connected_components(
        edges_df, "a", "b", ["scope"], edges_in_memory=120
    )
    assert_same_rows(components_df, expected)


def random_pairs():
    rng = Random(2)
    pairs = {(rng.randrange(60), rng.randrange(60)) for _ in range(700)}
    return [(0, rng.randrange(4), a, b) for a, b in sorted(pairs)]


def chain_of_displacements():
    return [(0, step, step // 2, (step + 1) // 2) for step in range(300)]


def all_tied():
    return [(0, 0, a, b) for a in range(20) for b in range(15)]


@pytest.mark.parametrize(
    ("crowded_scope", "largest_class", "load_per_walk"),
    [(random_pairs, 9, 700), (chain_of_displacements, 1, 360), (all_tied, 3, 120)],
)
def test_assignment_of_skewed_scope_matches_sequential_greedy(
    spark, crowded_scope, largest_class, load_per_walk
):
    rng = Random(3)
    edges = crowded_scope() + [(1, 0, 900, 900), (1, 1, 900, 901), (1, 2, 901, 901)]
    edges = [(scope, tier, left, -1 - right) for scope, tier, left, right in edges]
    class_keys = sorted(
        {(edge[0], class_id) for edge in edges for class_id in edge[2:]}
    )
    members = [key for key in class_keys for _ in range(rng.randint(1, largest_class))]
    rng.shuffle(members)
    rows = [
        (*key, (key[1] < 0) * rng.randint(1, 2), n) for n, key in enumerate(members)
    ]
    rows_by_class = {
        class_id: [row[2:] for row in rows if row[1] == class_id]
        for _, class_id in class_keys
    }
    pairs = [
        (tier, a, b)
        for _, tier, x, y in edges
        for a in rows_by_class[x]
        for b in rows_by_class[y]
    ]
    assignments_df = assign_greedily(
        spark.createDataFrame(rows, "scope long, class_id long, part long, row long"),
        spark.createDataFrame(edges, "scope long, tier long, left long, right long"),
        load_per_walk,
    )
    expected_pairs = greedy_match(sorted(pairs), itemgetter(1), itemgetter(2))
    assert_same_rows(
        assignments_df, [(left[1], *right) for _, left, right in expected_pairs]
    )

"""Tests for connected components against a brute-force set-merging implementation."""

import random

import pytest

from epimart.operators import components
from epimart.runtime import checkpoint, create_small_df


def brute_force_components(edges):
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node |= dict.fromkeys(merged, merged)
    return {
        node: min(component)
        for node, component in component_by_node.items()
        if node != min(component)
    }


def collect_components(spark, edges, **options):
    components_df = components.connected_components(
        create_small_df(spark, edges, "a int, b int"), **options
    )
    return sorted(map(tuple, components_df.collect()))


@pytest.mark.parametrize("seed", range(3))
def test_random_graphs_match_brute_force(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(70)] + [(5, 5)]
    assert collect_components(spark, edges) == sorted(
        brute_force_components(edges).items()
    )


def test_star_graphs_with_lowest_and_highest_hub_ids(spark):
    edges = [(500, leaf) for leaf in range(200, 400)] + [
        (0, leaf) for leaf in range(1, 150)
    ]
    assert collect_components(spark, edges, rows_per_slice=20) == sorted(
        brute_force_components(edges).items()
    )


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    checkpoint_calls = []
    monkeypatch.setattr(
        components,
        "checkpoint",
        lambda df: checkpoint_calls.append(1) or checkpoint(df),
    )
    assert collect_components(spark, [(i, i + 1) for i in range(1000)]) == [
        (i, 0) for i in range(1, 1001)
    ]
    assert len(checkpoint_calls) <= 12


def test_ignores_self_loops_and_null_endpoints(spark):
    assert collect_components(spark, [(1, 1), (2, None)]) == []

"""Tests that connected components of linked documents are independent of link partitioning."""

import random
from itertools import pairwise

import pytest

from epimart.llm.link_groups import (
    LINK_SCHEMA,
    MAX_LINKS_IN_MEMORY,
    find_link_components,
)
from epimart.runtime import create_small_df
from tests.llm.corpus import counted


@pytest.mark.parametrize("links_at_once", [5, MAX_LINKS_IN_MEMORY])
def test_finds_components_for_chains_stars_and_edge_cases(
    spark, configure, links_at_once
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain_ids = random.Random(3).sample(range(100, 130), 30)
    star_links = [(doc_id, 700) for doc_id in range(500, 800)]
    links = [
        *pairwise(chain_ids),
        *star_links,
        *star_links[:9],
        (1, 1),
        (2, None),
        (None, None),
        (3, 4),
        (4, 3),
    ]
    components = find_link_components(
        create_small_df(spark, links, LINK_SCHEMA), links_at_once
    )
    expected = [
        (4, 3),
        *((n, 100) for n in range(101, 130)),
        *((n, 500) for n in range(501, 800)),
    ]
    assert counted(components.rows.collect()) == counted(expected)


def test_empty_input_returns_no_components(spark):
    assert (
        find_link_components(create_small_df(spark, [], LINK_SCHEMA)).rows.collect()
        == []
    )

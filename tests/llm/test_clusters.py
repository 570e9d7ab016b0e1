"""Tests for connected components, with edge lists that do and do not fit in a single task."""

import random

import pytest

from tallyhouse.llm.clusters import find_clusters
from tallyhouse.session import create_small_dataframe
from tests.helpers import assert_rows
from tests.llm.made_up import find_connected_components


@pytest.mark.parametrize("links_per_task", [100, 1000])
def test_handles_chains_hubs_and_duplicate_edges(spark, links_per_task):
    chain = random.Random(1).sample(range(1000, 2000), 12)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200)),
        (-1, 2**40),
        (-1, 2**40),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_rows(
        find_clusters(
            create_small_dataframe(spark, edges, "a long, b long"), links_per_task
        ),
        expected.items(),
    )

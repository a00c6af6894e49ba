"""Reports over several events or tables against their SQL, on the plain and the odd
tables, and connected groups against a plain search."""

import random

import pytest

from eventide.operators.components import connected_groups


def test_connected_groups(spark):
    """A long chain, a node with many links, and random links, all made up for the test."""
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(200)] + [(1000, 1001 + i) for i in range(300)]
    links += [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(180)] + [(5000, 5000)]
    group = {}
    for a, b in links:
        if a != b:
            members = group.get(a, {a}) | group.get(b, {b})
            group.update(dict.fromkeys(members, members))
    found = connected_groups(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.node: r.group_id for r in found} == {node: min(members) for node, members in group.items()}
    assert len(found) == len(group)

"""Connected components against a plain search, and the rounds that they take."""

import os
import random

import pytest

from tidewater.llm import components
from tidewater.llm.components import connected_components


def _smallest_reached(edges):
    near = {}
    for a, b in edges:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        waiting = [start]
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting.extend(near[node])
    return found


@pytest.mark.parametrize("together", [30, 1 << 18])
def test_components_equal_a_plain_search(spark, scratch_dir, monkeypatch, together):
    monkeypatch.setattr(components, "CONTRACTED_EDGES", together)
    draw = random.Random(3)
    edges = [(draw.randrange(900), draw.randrange(900)) for _ in range(420)]  # single links, trees and one large part
    edges += [(2000 + i, 2001 + i) for i in range(300)] + [(5000, 4000 + i) for i in range(300)] + edges[:50]
    draw.shuffle(edges)
    table = spark.createDataFrame(edges, "a long, b long").repartition(7)
    rows = connected_components(table, f"{scratch_dir}/rounds").collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.root for r in rows} == _smallest_reached(edges)


def test_a_chain_is_connected_without_a_round_for_each_doubling(spark, scratch_dir):
    edges = [(i, i + 1) for i in range(500)]
    table = spark.createDataFrame(edges, "a long, b long")
    assert {r.root for r in connected_components(table, f"{scratch_dir}/chain").collect()} == {0}
    assert len([name for name in os.listdir(f"{scratch_dir}/chain") if name.isdigit()]) <= 2

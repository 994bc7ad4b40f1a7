"""Connected components of a graph kept as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tidewater.sources.tables import materialize

CONTRACTED_EDGES = 1 << 18  # that a task looks at together


def star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from each node to the smallest that it reaches by the edges ``a, b``."""
    nodes, codes = np.unique(np.concatenate([a, b]), return_inverse=True)
    parent = list(range(len(nodes)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for i, j in zip(codes[: len(a)].tolist(), codes[len(a) :].tolist()):
        i, j = root(i), root(j)
        parent[max(i, j)] = min(i, j)
    roots = np.fromiter(map(root, range(len(nodes))), np.int64, len(nodes))
    linked = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[linked], nodes[roots[linked]]


def _contract(edges: DataFrame, folder: str, count: int) -> DataFrame:
    """Edges that connect the same nodes: each task makes stars of those it holds, and stores them.

    ``count`` is the number of edges or more. Tasks get as many as they can look at together.
    """

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def stars() -> pa.RecordBatch:
            ends = (np.concatenate([batch.column(c).to_numpy() for batch in held]) for c in ("a", "b"))
            return pa.RecordBatch.from_arrays([pa.array(end) for end in star_edges(*ends)], ["a", "b"])

        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= CONTRACTED_EDGES:
                yield stars()
                held, size = [], 0
        if held:
            yield stars()

    few = edges.coalesce(-(-count // CONTRACTED_EDGES) or 1)
    return materialize(edges.sparkSession, few.mapInArrow(contract, "a long, b long"), folder)


def _count_edges(edges: DataFrame) -> tuple[int, bool]:
    """The number of edges, and whether they form only stars around smallest nodes."""
    ends = edges.selectExpr("a node", "1 up", "0 down").unionByName(edges.selectExpr("b node", "0 up", "1 down"))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    found = nodes.agg(F.sum("up"), F.max(F.col("up") + F.col("down"))).first()
    return found[0] or 0, (found[1] or 0) < 2


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a``, ``b``): the smallest node it reaches.

    Tasks first connect what they can with the edges they hold. Each round then links the neighbours
    of a node to the smallest of them, first the larger neighbours, then the smaller ones, until
    every component is a star. Rounds are written to ``folder`` on shared storage. The number of
    rounds grows with the logarithm of the longest path.
    """
    given = edges.where("a != b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct()
    given = materialize(edges.sparkSession, given, f"{folder}/given")
    current, step = _contract(given, f"{folder}/0", given.count()), 0
    while True:
        count, stars_only = _count_edges(current)
        if stars_only:
            break
        step += 1
        both = current.unionByName(current.selectExpr("b a", "a b"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").selectExpr("b a", "m b")
        small = large.unionByName(least.where("m < a").selectExpr("a", "m b")).where("a != b")
        # a node has no more smaller neighbours than there were tasks
        smaller = Window.partitionBy("a").orderBy("b")
        found = small.withColumns({"m": F.first("b").over(smaller), "before": F.lag("b").over(smaller)})
        linked = found.where("before is null or before != b").selectExpr("if(b = m, a, b) a", "m b")
        current = _contract(linked, f"{folder}/{step}", 2 * count)
    stars = current.selectExpr("a node", "b root")
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())

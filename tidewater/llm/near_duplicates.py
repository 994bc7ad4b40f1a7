"""Exact Jaccard self-join of documents on five-word shingles, as classes of linked texts.

The Jaccard distance is a metric, so distances to a pivot bound the distance of two
documents: |d(x, p) - d(y, p)| <= d(x, y). That settles most pairs near a pivot. It says
nothing where everything is far from every pivot, as unrelated texts are (distance 1), so
the corpus is divided first: documents that share one of many min-wise keys fall in one
region. Two texts of similarity 0.8 miss each other there with a chance below 1e-12.

1. Documents with equal sets are one from here on.
2. Min-wise keys form regions: connected groups of documents that share any.
3. Every document of a region is compared with the region's pivot. In most regions all are
   close to it, which ends them. From others, what lies outside the ball around the pivot
   goes on, with the documents inside it that the triangle inequality can't rule out.
4. These are divided again, into documents that share one of the rarest shingles of their
   region, and compared with the pivots of these smaller regions.
5. What is left of those is joined pivot by pivot, in blocks of bounded size, skipping pairs
   that are linked already or too far apart by an earlier pivot.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.frames import add_columns
from tidewater.llm.hashing import mix, symbol_values
from tidewater.llm.shingles import shingle_sets
from tidewater.session import work_dir
from tidewater.sources.tables import materialize

KEYS, KEY_HASHES = 54, 4  # a pair of similarity s shares no key with chance (1 - s**4)**54
BLOCK_BYTES = 2 << 20
_FACTORS = symbol_values(KEYS * KEY_HASHES) | np.uint64(1)


def minwise_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of a non-empty set; each joins the smallest values under several hash functions."""
    least = np.full(KEYS * KEY_HASHES, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 512):  # products that fit in the processor's cache
        products = np.multiply.outer(_FACTORS, shingles[at : at + 512])
        np.minimum(least, products.min(axis=1), out=least)
    keys = np.arange(KEYS, dtype=np.uint64)
    for row in least.reshape(KEYS, KEY_HASHES).T:
        keys = mix(keys * _FACTORS[0] + row)
    return keys.astype(np.int64)


def similar(overlap: np.ndarray | int, a: np.ndarray | int, b: np.ndarray | int, percent: int) -> np.ndarray | bool:
    """Whether sets of sizes a and b with this overlap are similar enough, in whole numbers."""
    return 100 * overlap >= percent * (a + b - overlap)


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Common values of two sorted sets."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    return int((b[np.minimum(at, len(b) - 1)] == a).sum()) if len(b) else 0


def link_region(sets: list[np.ndarray], percent: int, near: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect exactly the documents that similar pairs connect.

    ``near`` marks documents known to be linked among themselves. Every document is a pivot
    in turn; distances to earlier pivots rule partners out.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    limit = 1 - percent / 100 + 1e-9
    group = np.arange(n)
    if near.any():
        group[near] = np.flatnonzero(near)[0]
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]  # small numbers for the shingles
    starts = np.cumsum(sizes) - sizes
    in_pivot = np.zeros(len(codes), bool)
    ruled: list[np.ndarray] = []  # distances to the pivots so far
    links = []
    for p in np.argsort(near, kind="stable").tolist():  # documents outside the ball first
        open_ = group != group[p]
        open_ &= (100 * np.minimum(sizes, sizes[p]) >= percent * np.maximum(sizes, sizes[p]))
        for d in ruled:
            open_ &= np.abs(d - d[p]) <= limit
        if not open_.any():
            continue
        own = codes[starts[p] : starts[p] + sizes[p]]
        in_pivot[own] = True
        if open_.sum() * 64 < n:
            overlap = np.zeros(n, np.int64)
            for i in np.flatnonzero(open_).tolist():
                overlap[i] = np.count_nonzero(in_pivot[codes[starts[i] : starts[i] + sizes[i]]])
        else:
            overlap = np.add.reduceat(in_pivot[codes], starts, dtype=np.int64)
            if len(ruled) < 16:
                ruled.append(1 - overlap / (sizes + sizes[p] - overlap))
        in_pivot[own] = False
        for i in np.flatnonzero(open_ & similar(overlap, sizes, sizes[p], percent)).tolist():
            if group[i] != group[p]:
                links.append((p, i))
                group[group == group[i]] = group[p]
    return links


def _place(texts: DataFrame, regions: DataFrame) -> DataFrame:
    """``doc_id, text, root``; by sorting, whatever the number of members."""
    return texts.where("text is not null").join(regions.withColumnRenamed("node", "doc_id").hint("merge"), "doc_id")


def _compare_with_pivots(placed: DataFrame, percent: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """Links of members to the pivot of their region, its smallest id, and what has to go on.

    A region goes on with its members outside the ball around the pivot and those inside it
    that may still be close to one outside.
    """
    spark = placed.sparkSession
    members = materialize(spark, placed, f"{folder}/texts")
    pivots = members.where("doc_id = root").selectExpr("root", "text pivot")
    paired = members.where("doc_id != root").join(pivots, "root")

    def measure(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        overlap, size, other = [], [], []
        texts, centres = batch.column("text").to_pylist(), batch.column("pivot").to_pylist()
        last, pivot = None, np.empty(0, np.uint64)
        for s, centre in zip(shingle_sets(texts), centres):
            if centre != last:
                last, pivot = centre, next(shingle_sets([centre]))
            overlap.append(_overlap(s, pivot))
            size.append(len(s))
            other.append(len(pivot))
        o, a, b = (np.array(x, np.int64) for x in (overlap, size, other))
        return {"distance": pa.array(1 - o / np.maximum(a + b - o, 1), pa.float64()), "linked": pa.array(similar(o, a, b, percent))}

    measured = materialize(spark, add_columns(paired, "distance double, linked boolean", measure, drop=["text", "pivot"]), f"{folder}/measured")
    border = measured.where("not linked").groupBy("root").agg(F.min("distance").alias("nearest"))
    reach = F.col("nearest") - (1 - percent / 100) - 1e-9
    going_on = measured.join(border, "root").where(~F.col("linked") | (F.col("distance") >= reach)).select("doc_id", "root", "linked")
    # the pivot itself has distance 0 to itself
    centres = border.where(reach <= 0).select(F.col("root").alias("doc_id"), "root", F.lit(True).alias("linked"))
    rest = materialize(spark, members.drop("root").join(going_on.unionByName(centres), "doc_id"), f"{folder}/rest")
    return measured.where("linked").selectExpr("doc_id a", "root b"), rest


def _sharing_rare_shingles(rest: DataFrame, percent: int, folder: str) -> DataFrame:
    """Edges ``a, b`` that connect all documents of a region that may be similar.

    With the shingles of a region ordered by their use, two sets of similarity t share one
    within the rarest 1 - t of each. A passage that many documents quote is no reason to
    compare them: its shingles come last.
    """

    def shingles(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        sets = [s.view(np.int64) for s in shingle_sets(batch.column("text").to_pylist())]
        return {"shingles": pa.array(sets, pa.list_(pa.int64()))}

    # the hash of the text tells rows apart that share an id
    texts = rest.select("root", "doc_id", F.xxhash64("text").alias("version"), "text")
    each = add_columns(texts, "shingles array<long>", shingles, drop=["text"]).select(
        "root", "doc_id", "version", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")
    )
    each = materialize(rest.sparkSession, each, folder)
    # counted before they are dealt out, as a passage may be in most documents of a region
    uses = each.groupBy("root", "shingle").agg(F.count("*").alias("uses")).where("uses > 1")
    used = each.join(uses, ["root", "shingle"])
    from_commonest = Window.partitionBy("doc_id", "version").orderBy(F.desc("uses"), F.desc("shingle"))
    rare = used.withColumn("place", F.dense_rank().over(from_commonest)).where(100 * F.col("place") >= percent * F.col("n"))
    return _edges_to_smallest(rare, "root", "shingle")


def _edges_to_smallest(rows: DataFrame, *key: str) -> DataFrame:
    """Edges ``a, b`` from every ``doc_id`` to the smallest that has the same key."""
    smallest = rows.groupBy(*key).agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last").drop("last")
    return rows.join(smallest, list(key)).where("doc_id != b").selectExpr("doc_id a", "b")


def _join_rest(rest: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` within each region of ``rest``.

    A region with much text is dealt into blocks, and each two of them are joined in a task.
    """
    sizes = rest.groupBy("root").agg(F.ceil(F.sum(F.octet_length("text")) / BLOCK_BYTES).alias("blocks"))
    own, other = F.expr("pmod(xxhash64(doc_id), blocks)"), F.col("other")
    dealt = (
        rest.join(sizes, "root")
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .where((other != own) | (F.col("blocks") == 1))
        .select("root", F.least(own, other).alias("i"), F.greatest(own, other).alias("j"), "doc_id", "linked", "text")
    )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                columns = [batch.column(c).to_pylist() for c in ("root", "i", "j", "doc_id", "linked")]
                yield from zip(*columns, shingle_sets(batch.column("text").to_pylist()))

        for _, region in groupby(rows(), key=lambda r: r[:3]):
            *_, ids, linked, sets = zip(*region)
            links = link_region(list(sets), percent, np.array(linked))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array([ids[i] for i in side], pa.int64()) for side in zip(*links)], ["a", "b"])

    return dealt.repartition("root", "i", "j").sortWithinPartitions("root", "i", "j", "doc_id").mapInArrow(join, "a long, b long")


def near_duplicate_classes(
    docs: DataFrame, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two documents are linked when ``100 * intersection >= percent * union`` of their shingle
    sets; ``component_id`` is the smallest id reachable by links. Null texts and texts
    without words have no shingles and no links. A null id has no component. Rows that share
    an id count as one document.
    """
    if percent < 80:
        raise ValueError("the keys find pairs of at least 80 percent")
    spark = docs.sparkSession
    run = work_dir(spark, "near-duplicates")
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def describe(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        sizes, sums, keys = [], [], []
        for s in shingle_sets(batch.column("text").to_pylist()):
            sizes.append(len(s))
            sums.append(b"".join(int(f(mix(s * _FACTORS[i]), initial=0)).to_bytes(8, "little") for i, f in enumerate((np.bitwise_xor.reduce, np.add.reduce))))
            keys.append(minwise_keys(s) if len(s) else np.empty(0, np.int64))
        return {"n_shingles": pa.array(sizes, pa.int64()), "set_hash": pa.array(sums, pa.binary()), "keys": pa.array(keys, pa.list_(pa.int64()))}

    described = add_columns(source, "n_shingles long, set_hash binary, keys array<long>", describe, drop=["text"])
    described = materialize(spark, described, f"{run}/sets")
    linkable = described.where("doc_id is not null and n_shingles > 0")
    same = linkable.groupBy("n_shingles", "set_hash").agg(F.min("doc_id").alias("first"))
    firsts = linkable.join(same, ["n_shingles", "set_hash"]).where("doc_id = first").select("doc_id", F.explode("keys").alias("key"))

    regions = materialize(spark, connected_components(_edges_to_smallest(firsts, "key"), f"{run}/regions"), f"{run}/members")

    # the only time that all texts move
    found, rest = _compare_with_pivots(_place(source, regions), percent, f"{run}/first")
    rarest = materialize(spark, connected_components(_sharing_rare_shingles(rest, percent, f"{run}/shingles"), f"{run}/parts"), f"{run}/divided")
    more, rest = _compare_with_pivots(_place(rest.select("doc_id", "text"), rarest), percent, f"{run}/second")
    links = found.unionByName(more).unionByName(_join_rest(rest, percent))
    classes = connected_components(links, f"{run}/links")

    named = described.select("doc_id", "n_shingles", "set_hash").join(same, ["n_shingles", "set_hash"], "left")
    return named.join(classes, F.col("first") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("root", F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id"))).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each class: the one with the smallest id.

    Rows without an id stay. The columns stay as they are.
    """
    classes = near_duplicate_classes(docs, percent, doc_id, text)
    others = classes.where("doc_id != component_id").select(F.col("doc_id").alias("__id")).distinct()
    return docs.join(others, F.col(doc_id) == F.col("__id"), "left_anti")

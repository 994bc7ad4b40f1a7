"""Find and remove benchmark passages in training documents, with Spark's own functions only.

A window is ten consecutive words of a benchmark item, or a whole shorter item. Looking up
every window of every document would hash each word ten times. Instead a document is cut in
blocks of five words: any ten words in a row contain a whole block. Most blocks occur nowhere
in the benchmark and need no more than one look at a small table of bits; around the others
the windows are looked up and compared word by word. The benchmark's blocks and windows are broadcast; documents
stay where they are read, and only hits are grouped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from tidewater.llm.frames import same_row, with_row_key

WINDOW_WORDS = 10
# What separates words: ASCII characters other than digits and letters.
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = _GAP.replace("[", "[^")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Beyond this many windows, a benchmark is joined by shuffling instead of broadcasting.
BROADCAST_WINDOWS = 5_000_000
# Bits of the table that blocks are tried against first; it is part of the query plan.
FILTER_BITS = 1 << 19


def words(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _GAP), "")


def _block_words(window_words: int) -> int:
    """Longest block such that any window of so many words holds a whole one."""
    return (window_words + 1) // 2


def _bit_table(hashes: DataFrame) -> tuple[Column, int]:
    """A table of bits, 32 to an entry, set where a hash ends in the bit's number; its bits."""
    bits = min(FILTER_BITS, max(1 << 10, 1 << (32 * hashes.count()).bit_length()))
    at = F.col("h").bitwiseAND(F.lit(bits - 1))
    one = F.expr(f"shiftleft(1L, int((h & {bits - 1}) & 31))")
    rows = hashes.groupBy(F.shiftright(at, 5).alias("entry")).agg(F.bit_or(one).alias("set")).collect()
    entries = [0] * (bits // 32)
    for row in rows:
        entries[row.entry] = row.set
    return F.expr(f"array({','.join(f'{e}L' for e in entries)})"), bits


def benchmark_windows(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct windows: ``window`` (words) and ``items``, the ids, as strings, that hold it."""
    listed = items.select(F.col(item_id).cast("string").alias("item"), words(F.col(text)).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - WINDOW_WORDS + 1, F.lit(1)))
    cut = listed.select("item", F.explode(F.transform(starts, lambda s: F.slice("w", s, WINDOW_WORDS))).alias("window"))
    return cut.groupBy("window").agg(F.collect_set("item").alias("items"))


def find_hits(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Per document with hits: ``__id, __text`` (see ``with_row_key``), ``hit_words`` (their
    places among the document's words, from 0, ascending) and ``items`` (sorted ids)."""
    windows = benchmark_windows(benchmark, item_id, item_text).persist()
    sizes = [row.n for row in windows.groupBy(F.size("window").alias("n")).count().where("n > 0").collect()]
    spread = F.broadcast if windows.count() <= BROADCAST_WINDOWS else (lambda df: df)
    classes = sorted({_block_words(n) for n in sizes}, reverse=True) or [_block_words(WINDOW_WORDS)]

    held = windows.withColumn("b", F.expr("int((size(window) + 1) / 2)"))
    places = F.sequence(F.lit(1), F.size("window") - F.col("b") + 1)
    anchors = held.select("b", F.explode(F.transform(places, lambda p: F.xxhash64(F.slice("window", p, F.col("b"))))).alias("h"))

    anchors = anchors.distinct().persist()
    table, bits = _bit_table(anchors)

    def may_hit(h: Column) -> Column:
        at = h.bitwiseAND(F.lit(bits - 1))
        return F.getbit(F.get(table, F.shiftright(at, 5).cast("int")), at.bitwiseAND(F.lit(31)).cast("int")) == 1

    def blocks(b: int) -> Column:
        starts = F.sequence(F.lit(0), F.floor(F.size("w") / b).cast("int") - 1)
        hashed = F.transform(starts, lambda k: F.struct(k.alias("k"), F.xxhash64(F.slice("w", k * b + 1, b)).alias("h")))
        near = F.transform(F.filter(hashed, lambda x: may_hit(x["h"])), lambda x: F.struct(
            F.lit(b).alias("b"),
            F.greatest(x["k"] * b - b + 1, F.lit(0)).alias("first"),
            x["h"].alias("h"),
            # from the first window that holds the block to the end of the last
            F.slice("w", F.greatest(x["k"] * b - b + 2, F.lit(1)), F.least(x["k"] * b, F.lit(b - 1)) + 2 * b).alias("near"),
        ))
        return F.when(F.size("w") >= b, near)

    source = with_row_key(docs, doc_id, text).select("__id", "__text", words(F.col(text)).alias("w"))
    all_blocks = F.concat(*(F.coalesce(blocks(b), F.array().cast(_BLOCK)) for b in classes))
    candidates = (
        source.select("__id", "__text", F.inline(all_blocks))
        .join(spread(anchors), ["b", "h"], "left_semi")
    )
    spans = reduce(DataFrame.unionByName, [
        candidates.where(F.col("b") == _block_words(n)).select(
            "__id", "__text", F.col("first"), F.posexplode(F.transform(
                F.sequence(F.lit(1), F.lit(_block_words(n))), lambda s: F.slice("near", s, n)
            )).alias("shift", "window"),
        )
        for n in (sizes or [WINDOW_WORDS])
    ])
    found = spans.join(spread(windows), "window").select(
        "__id", "__text", "items", F.struct((F.col("first") + F.col("shift")).alias("at"), F.size("window").alias("n")).alias("span")
    )
    hits = found.groupBy("__id", "__text").agg(F.collect_set("span").alias("spans"), F.collect_set("items").alias("items"))
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["at"], s["at"] + s["n"] - 1)))
    return hits.select(
        "__id", "__text",
        F.array_sort(F.array_distinct(covered)).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
    )


_BLOCK = "array<struct<b:int,first:int,h:bigint,near:array<string>>>"


def mark_contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``hit_words`` and ``items`` (null without hits) to every row of ``docs``.

    Null and empty texts have no words and no hits, items without words no windows. Rows that
    repeat get the same result each. Given columns of these names are replaced.
    """
    rows = with_row_key(docs.drop("hit_words", "items"), doc_id, text)
    hits = find_hits(docs, benchmark, doc_id, text)
    return rows.join(hits, same_row(rows, hits), "left").drop("__id", "__text")


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, unit: str = "document", doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` without benchmark passages; the columns stay as they are.

    ``unit="document"`` drops every document with a hit, ``unit="span"`` only cuts the words
    hit, each with what separates it from the next word. Clean documents are unchanged.
    """
    if unit == "document":
        rows = with_row_key(docs, doc_id, text)
        hits = find_hits(docs, benchmark, doc_id, text)
        return rows.join(hits, same_row(rows, hits), "left_anti").drop("__id", "__text")
    if unit != "span":
        raise ValueError(f"unknown unit {unit!r}")
    marked = mark_contamination(docs.withColumn("__original", F.struct("*")), benchmark, doc_id, text)
    parts = F.regexp_extract_all(F.col(text), F.lit(f"{_WORD}(?:{_GAP})?"), F.lit(0))
    kept = F.filter(F.transform(parts, lambda part, i: F.struct(part.alias("part"), i.alias("i"))),
                    lambda p: ~F.array_contains("hit_words", p["i"]))
    cut = F.concat(F.regexp_extract(F.col(text), "^" + _GAP, 0), F.array_join(F.transform(kept, lambda p: p["part"]), ""))
    rest = [F.col("__original")[c].alias(c) if c != text else F.when(F.col("hit_words").isNull(), F.col(text)).otherwise(cut).alias(text) for c in docs.columns]
    return marked.select(*rest)

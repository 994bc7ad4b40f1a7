"""Ready-to-run corpus jobs over a folder of tables.

Each takes a session and a folder holding ``documents``, ``pages``, ``benchmark`` and
``conversations`` (as ``{name}.parquet``), runs one operator over the whole table and
returns a compact account of its result: counts and checksums instead of texts and ids.
Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StructType

from tidewater.llm import chat, decontamination, exact_dedup, importance, language, near_duplicates, packing, repeats, token_counts, token_store, url_rules, warc, whitening
from tidewater.llm.frames import add_columns
from tidewater.session import configure, work_dir
from tidewater.sources.tables import materialize, read_table

# The web crawl's standing rules.
CRAWL_RULES = (
    url_rules.UrlRule("org", "/", "allow"),
    url_rules.UrlRule("example.org", "/es/", "block"),
    url_rules.UrlRule("example.org", "/en/1", "block"),
    url_rules.UrlRule("com", "/fr/", "allow"),
    url_rules.UrlRule("com", "/de/", "block"),
)
CONTEXT_TOKENS = 1024


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables, "documents")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens, with a checksum of their ids."""
    docs = _documents(spark, tables)
    pieces = packing.pack_documents(docs, _tokenizer("word_bpe_49k.json"), end_id=1)
    return _with_checksum(pieces).drop("n_tokens")


def judge_page_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page."""
    configure(spark)
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, CRAWL_RULES, drop=["url"])


def count_document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    docs = _documents(spark, tables).select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "text"
    )
    counted = token_counts.count_tokens(docs, _tokenizer("byte_bpe_50k.json"), drop=["text"])
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def find_benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items concerned."""
    docs = _documents(spark, tables).select("doc_id", "text")
    counted = docs.withColumn("n_words", F.size(decontamination.words(F.col("text"))).cast("long"))
    marked = decontamination.mark_contamination(counted, read_table(spark, tables, "benchmark"))
    n_hit = F.coalesce(F.size("hit_words"), F.lit(0)).cast("long")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return marked.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def find_document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: the copy that stays, the size of its group, and a digest of its text."""
    return exact_dedup.find_copies(_documents(spark, tables)).withColumnRenamed("__id", "doc_id").drop("__text")


def archive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages as WARC archives, read them back, and account for every record."""
    configure(spark)
    path = work_dir(spark, "archives") + "/warc"
    warc.write_pages(read_table(spark, tables, "pages"), path)
    records = warc.read_archives(spark, path).where("headers is not null").drop("block")

    def value(name: str) -> Column:
        return F.col("headers")[name]

    def page(name: str) -> Column:
        return F.regexp_extract(value(name), r"<urn:page:(-?\d+)>", 1).try_cast("long")

    return records.select(
        page("warc-record-id").alias("page_id"),
        value("x-payload-length").cast("long").alias("payload_bytes"),
        F.regexp_replace(value("warc-payload-digest"), "^sha1:", "").alias("payload_digest"),
        value("warc-type").alias("record_type"),
        page("warc-refers-to").alias("refers_to"),
    )


def _with_checksum(rows: DataFrame) -> DataFrame:
    """Replace ``ids`` by their number, ``n_tokens``, and ``ids_crc32``."""

    def checksum(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        ids = batch.column("ids")
        values, bounds = ids.values.to_numpy(), ids.offsets.to_numpy()
        sums = [packing.crc32_of_ids(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        return {"n_tokens": pa.array(np.diff(bounds), pa.int64()), "ids_crc32": pa.array(sums, pa.int64())}

    return add_columns(rows, "n_tokens long, ids_crc32 long", checksum, drop=["ids"])


def store_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as compressed token files, read them back, and place every document."""
    run = work_dir(spark, "token-files")
    token_store.write_token_files(_documents(spark, tables), f"{run}/files", _tokenizer("byte_bpe_50k.json"), end_id=2)
    found = materialize(spark, token_store.index_token_files(spark, f"{run}/files"), f"{run}/index")
    files = found.groupBy("file").agg(F.sum("n_tokens").alias("n"), F.min("doc_id").alias("first"))
    earlier = Window.orderBy(F.col("first").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    bases = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    start = (F.col("base") + F.col("start_in_file")).alias("start")
    return found.join(bases, "file").select("doc_id", start, "n_tokens", "ids_crc32")


def account_for_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and digest their turns and the text to be learnt."""
    parts = chat.format_conversations(turns)
    schema = StructType([parts.schema["conv_id"], *StructType.fromDDL(
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind: list[pa.DataType] = []

        def rows() -> Iterator[dict]:
            for batch in batches:
                kind[:] = [batch.column("conv_id").type]
                yield from batch.to_pylist()

        found = []
        for key, group in groupby(rows(), key=lambda r: r["conv_id"]):
            turns_sum, loss_sum = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0

            def texts() -> Iterator[str]:
                nonlocal loss_chars, formatted_chars
                for row in group:
                    formatted_chars += len(row["text"])
                    for span in row["spans"]:
                        learnt = chat.unescape(row["text"][span["start"] : span["end"]])
                        loss_chars += len(learnt)
                        loss_sum.update(learnt.encode())
                    yield row["text"]

            for role, text in chat.read_turns(texts()):
                n_turns += 1
                turns_sum.update(f"{role}\n{text}\n".encode())
            found.append((key, n_turns, turns_sum.hexdigest(), loss_chars, loss_sum.hexdigest(), formatted_chars))
            if len(found) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), [*kind, *[None] * 5])], schema.names)
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), [*kind, *[None] * 5])], schema.names)

    return parts.mapInArrow(digest, schema)


def identify_document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict every document's language with a model that never saw a fourth of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = _documents(spark, tables).withColumn("held_out", held_out)
    model = language.train(docs.where(~F.col("held_out")))
    return language.identify_languages(docs.select("doc_id", "held_out", "text"), model, drop=["text"])


def find_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its number of five-word shingles and the class of texts it belongs to."""
    return near_duplicates.near_duplicate_classes(_documents(spark, tables))


def remove_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its words, those that an earlier document holds in a row of 13, and a digest of the rest."""
    found = repeats.find_repeats(_documents(spark, tables).select("doc_id", "text"))

    def digest(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        n_words, n_removed, sums = [], [], []
        for text, factors in zip(batch.column("text").to_pylist(), batch.column("factors").to_pylist()):
            words = (text or "").encode().split()  # of bytes: at ASCII white space only
            if factors:
                kept = repeats.kept_words(len(words), factors)
                n_removed.append(len(words) - int(kept.sum()))
                n_words.append(len(words))
                words = compress(words, kept.tolist())
            else:
                n_removed.append(0)
                n_words.append(len(words))
            sums.append(hashlib.sha256(b" ".join(words)).hexdigest())
        return {"n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "kept_sha256": pa.array(sums, pa.string())}

    return add_columns(found, "n_words long, n_removed long, kept_sha256 string", digest, drop=["text", "factors"])


def whiten_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every usable embedding on the eight main components, with what these explain.

    Entries are taken as fixed-point numbers in steps of 1/1024. Vectors that are null, hold
    null or non-finite entries, or have another length than the longest, are left out.
    """
    configure(spark)
    rows = read_table(spark, tables, "embeddings").select("vec_id", "embedding")
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    size = rows.where(finite).agg(F.max(F.size("embedding"))).first()[0] or 0
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024).cast("long") + 100_000)
    vectors = rows.where(finite & (F.size("embedding") == size)).select("vec_id", steps.alias("x"))
    model = whitening.fit_whitening(vectors, "x")
    if model is None:
        return spark.createDataFrame([], StructType([rows.schema["vec_id"], *StructType.fromDDL(
            "component int, n long, deviation long, whitened double, explained double, identity_error double")]))
    error = whitening.identity_error(vectors, "x", model)
    explained = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances))
    return whitening.whiten(vectors, "x", model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")
    ).select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
             F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def draw_like_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """Draw 5 % of the documents by likeness to the benchmark; weight, score and rank of each."""
    docs = _documents(spark, tables).select("doc_id", "text")
    drawn = importance.resample(docs, read_table(spark, tables, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")

"""Acceptance audits over the warehouse: latency, concurrency, volume, completeness,
file sizes and schema. Each returns one row with its figures and a ``passed`` verdict.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import as_of_ts, lag_seconds
from tidewater.operators.quantiles import exact_quantiles, value_histogram
from tidewater.schema import MEASUREMENT_COLUMNS

AsOf = str | dt.datetime | None


def audit_latency(
    m: DataFrame, as_of: AsOf = None, minutes: int = 20, threshold_s: float = 900
) -> DataFrame:
    """Event-to-table lag of rows with ``event_ts >= as_of - minutes``.

    recent_rows, exact p99_s (interpolated) and avg_s, both to 1 place and 0.0 with no
    rows; passes when p99_s < threshold_s, so an empty window passes. Everything comes
    from one histogram of whole-second lags, exact and bounded in memory.
    """
    since = as_of_ts(as_of) - F.expr(f"INTERVAL {int(minutes)} MINUTES")
    hist = value_histogram(m.filter(F.col("event_ts") >= since), lag_seconds())
    # quantile rows (at most one) and the moments are stacked and folded into one row,
    # so an empty window still yields its row of zeros
    q = exact_quantiles(hist, {"p99": 0.99}).select(
        F.col("rows").alias("recent_rows"), F.lit(None).cast("double").alias("avg"), "p99"
    )
    moments = hist.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("recent_rows"),
        (F.sum(F.col("v") * F.col("n")) / F.sum("n")).alias("avg"),
        F.lit(None).cast("double").alias("p99"),
    )
    one = moments.unionByName(q).agg(
        F.max("recent_rows").alias("recent_rows"),
        F.round(F.coalesce(F.max("p99"), F.lit(0.0)), 1).alias("p99_s"),
        F.round(F.coalesce(F.max("avg"), F.lit(0.0)), 1).alias("avg_s"),
    )
    return one.select(
        F.col("recent_rows").cast("bigint").alias("recent_rows"),
        "p99_s",
        "avg_s",
        (F.col("p99_s") < F.lit(float(threshold_s))).alias("passed"),
    )


def audit_concurrency(m: DataFrame, min_ships: int = 2) -> DataFrame:
    """Most distinct ships loaded within one ``recorded_at`` minute (0 if empty); passes at ``min_ships``."""
    per_minute = m.groupBy(F.date_trunc("minute", "recorded_at").alias("minute")).agg(
        F.count_distinct("source_id").alias("ships")
    )
    return per_minute.agg(
        F.coalesce(F.max("ships"), F.lit(0)).cast("bigint").alias("max_ships_in_one_minute")
    ).select("max_ships_in_one_minute", (F.col("max_ships_in_one_minute") >= min_ships).alias("passed"))


def _distinct_with_null(col: str):
    """Distinct values of ``col`` where NULL counts as one more value."""
    return F.count_distinct(col) + F.max(F.when(F.col(col).isNull(), 1).otherwise(0))


def audit_volume(m: DataFrame) -> DataFrame:
    """Rows, distinct ships and distinct files (NULL key as one); passes with rows, 2 ships and 2 files."""
    agg = m.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("source_id").alias("distinct_ships"),
        F.coalesce(_distinct_with_null("file_key"), F.lit(0)).cast("bigint").alias("distinct_files"),
    )
    return agg.select(
        "total_rows",
        "distinct_ships",
        "distinct_files",
        (
            (F.col("total_rows") > 0) & (F.col("distinct_ships") >= 2) & (F.col("distinct_files") >= 2)
        ).alias("passed"),
    )


def audit_completeness(m: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct keys in table and registry (NULL as one) with the keys missing on each side.

    Both key columns are tagged and unioned, then grouped once by key (NULL is a group),
    so the comparison is a single shuffle with map-side combining and no join.
    """
    tagged = m.select("file_key", F.lit(True).alias("in_table"), F.lit(False).alias("in_registry")).unionByName(
        registry.select("file_key", F.lit(False).alias("in_table"), F.lit(True).alias("in_registry"))
    )
    keys = tagged.groupBy("file_key").agg(
        F.bool_or("in_table").alias("t"), F.bool_or("in_registry").alias("r")
    )
    agg = keys.agg(
        F.count_if("t").alias("table_keys"),
        F.count_if("r").alias("registry_keys"),
        F.count_if(F.col("t") & ~F.col("r") & F.col("file_key").isNotNull()).alias("missing_in_registry"),
        F.count_if(F.col("r") & ~F.col("t")).alias("missing_in_table"),
    )
    return agg.select(
        "table_keys",
        "registry_keys",
        (F.col("table_keys") == F.col("registry_keys")).alias("passed"),
        "missing_in_registry",
        "missing_in_table",
    )


def audit_file_sizes(spark: SparkSession, path: str, min_kb: float = 1.0) -> DataFrame:
    """Number, total bytes and mean size in KB of the Parquet data files under ``path``.

    Lists the files through the binary file source without reading their content (only
    ``length`` is selected). Passes when the mean is at least ``min_kb``.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(path)
        .select("length")
    )
    agg = files.agg(
        F.count(F.lit(1)).alias("num_files"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("total_bytes"),
    )
    avg_kb = F.when(
        F.col("num_files") > 0, F.round(F.col("total_bytes") / F.col("num_files") / 1024.0, 1)
    ).otherwise(F.lit(0.0))
    return agg.select("num_files", "total_bytes", avg_kb.alias("avg_kb")).withColumn(
        "passed", F.col("avg_kb") >= F.lit(float(min_kb))
    )


def audit_schema(spark: SparkSession, columns: list[str], expected: list[str] = MEASUREMENT_COLUMNS) -> DataFrame:
    """Column names beyond and missing from the expected nine, sorted; types are not compared."""
    extra = sorted(c for c in columns if c not in expected)
    missing = sorted(c for c in expected if c not in columns)

    def names(values: list[str]):
        return F.array(*[F.lit(v) for v in values]).cast("array<string>")

    return spark.range(1).select(
        names(extra).alias("extra"),
        names(missing).alias("missing"),
        F.lit(not extra and not missing).alias("passed"),
    )


def audit_report(
    spark: SparkSession,
    m: DataFrame,
    registry: DataFrame,
    table_path: str,
    table_columns: list[str],
    as_of: AsOf = None,
) -> DataFrame:
    """All six audits as rows (check, passed, detail, n_passed); a check that raises fails.

    Each audit is one small aggregate; its single row is fetched so that an error in one
    check becomes a failed row instead of failing the report. The six are independent, so
    they are submitted together from a few driver threads and share the executors.
    """
    checks = [
        ("latency", lambda: audit_latency(m, as_of)),
        ("concurrency", lambda: audit_concurrency(m)),
        ("volume", lambda: audit_volume(m)),
        ("completeness", lambda: audit_completeness(m, registry)),
        ("file_sizes", lambda: audit_file_sizes(spark, table_path)),
        ("schema", lambda: audit_schema(spark, table_columns)),
    ]
    def run(check) -> tuple[str, bool, str]:
        name, build = check
        try:
            row = build().first().asDict()
            passed = bool(row.pop("passed"))
            detail = ", ".join(f"{k}={v}" for k, v in row.items())
        except Exception as exc:  # a failing check is reported, not raised
            passed, detail = False, f"error: {type(exc).__name__}: {exc}"
        return name, passed, detail

    with ThreadPoolExecutor(max_workers=len(checks)) as pool:
        rows = list(pool.map(run, checks))
    n_passed = sum(1 for _, p, _ in rows if p)
    return spark.createDataFrame(
        [(c, p, d, n_passed) for c, p, d in rows],
        "check string, passed boolean, detail string, n_passed bigint",
    )


AUDIT_LATENCY_SQL = """
WITH r AS (
  SELECT date_diff('second', event_ts, recorded_at) AS lag FROM measurements
  WHERE event_ts >= TIMESTAMPTZ '2025-06-30 12:00:00+00' - INTERVAL 20 MINUTE)
SELECT count(*) AS recent_rows,
       round(coalesce(quantile_cont(lag, 0.99), 0.0), 1) AS p99_s,
       round(coalesce(avg(lag), 0.0), 1) AS avg_s,
       round(coalesce(quantile_cont(lag, 0.99), 0.0), 1) < 900 AS passed
FROM r
"""

AUDIT_CONCURRENCY_SQL = """
SELECT coalesce(max(n), 0) AS max_ships_in_one_minute, coalesce(max(n), 0) >= 2 AS passed
FROM (SELECT date_trunc('minute', recorded_at) AS minute, count(DISTINCT source_id) AS n
      FROM measurements GROUP BY 1)
"""

AUDIT_VOLUME_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT source_id) AS distinct_ships,
       count(DISTINCT coalesce(file_key, chr(0))) AS distinct_files,
       count(*) > 0 AND count(DISTINCT source_id) >= 2
         AND count(DISTINCT coalesce(file_key, chr(0))) >= 2 AS passed
FROM measurements
"""

AUDIT_COMPLETENESS_SQL = """
WITH t AS (SELECT DISTINCT file_key FROM measurements),
     r AS (SELECT DISTINCT file_key FROM processed_files),
     c AS (SELECT (SELECT count(*) FROM t) AS table_keys, (SELECT count(*) FROM r) AS registry_keys)
SELECT table_keys, registry_keys, table_keys = registry_keys AS passed,
       (SELECT count(*) FROM t WHERE file_key IS NOT NULL
          AND file_key NOT IN (SELECT file_key FROM r WHERE file_key IS NOT NULL)) AS missing_in_registry,
       (SELECT count(*) FROM r WHERE NOT EXISTS (
          SELECT 1 FROM t WHERE t.file_key IS NOT DISTINCT FROM r.file_key)) AS missing_in_table
FROM c
"""

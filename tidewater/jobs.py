"""Ready-to-run reports and pipeline runs over a folder of tables.

Each job takes a session and a folder holding ``measurements``, ``processed_files``,
``landing_files``, ``notifications`` and ``attempts`` (as ``{name}.parquet``), and returns
a DataFrame. Report defaults (``as_of`` and windows) are those of the operations team's
standing reports for the June 2025 fleet data; pass others as keyword arguments.

Jobs that write (ingest, merge, registry, layout) never modify the given folder: they
work in a fresh folder under the cluster's shared checkpoint folder, layered over the
given tables, and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import extra_fields, lifecycle, records
from tidewater.plans import audit, faults, fleet, health, ingest, metrics, proximity
from tidewater.schema import (
    ATTEMPTS_SCHEMA,
    LANDING_SCHEMA,
    MEASUREMENTS_SCHEMA,
    NOTIFICATIONS_SCHEMA,
    REGISTRY_SCHEMA,
    ROWS_PER_FILE,
)
from tidewater.session import configure, work_dir
from tidewater.sources.landing import landing_table
from tidewater.sources.notifications import parse_notifications as _parse_notifications
from tidewater.sources.tables import is_folder, table_path
from tidewater.sources.warehouse import (
    Warehouse,
    register_tables,
    scan_measurements as _scan,
    write_clustered,
)
from tidewater.streaming.announced import announced_files, announced_stream
from tidewater.streaming.live import (
    file_status_counts_stream,
    records_per_hour_stream,
    ships_per_minute_stream,
    ships_per_minute_total,
    status_counts_total,
)

# Report times of the standing reports, and the load time stamped by the ingest jobs.
DAILY_AS_OF = "2025-06-30 12:00:00"
MONTHLY_AS_OF = "2025-07-10 12:00:00"
KPI_AS_OF = "2025-06-29 00:00:00"
LOAD_TIME = "2025-07-01 00:00:00"
# Messages published later may still be acknowledged in time.
OUTAGES_UNTIL = "2025-06-30 23:45:00"


def _m(spark: SparkSession, tables: str) -> DataFrame:
    configure(spark)
    return _scan(spark, table_path(tables, "measurements"))


def _registry(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.schema(REGISTRY_SCHEMA).parquet(table_path(tables, "processed_files"))


def _landing(spark: SparkSession, tables: str) -> DataFrame:
    configure(spark)
    files = landing_table(spark, table_path(tables, "landing_files"))
    # a listing table kept in a few large row groups reads as a few partitions; only then
    # are the bodies spread over the cores (planning only, no job, to find out)
    wanted = max(8, spark.sparkContext.defaultParallelism * 2)
    if files.rdd.getNumPartitions() < wanted:
        files = files.repartition(wanted)
    return files


def _notifications(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.schema(NOTIFICATIONS_SCHEMA).parquet(table_path(tables, "notifications"))


def _attempts(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.schema(ATTEMPTS_SCHEMA).parquet(table_path(tables, "attempts"))


def _warehouse(spark: SparkSession, tables: str, label: str) -> Warehouse:
    return Warehouse(root=work_dir(spark, label), base=tables)


# ---- fleet cards -------------------------------------------------------------------

def total_records(spark: SparkSession, tables: str) -> DataFrame:
    return fleet.total_records(_m(spark, tables))


def records_today(spark: SparkSession, tables: str, as_of: str = DAILY_AS_OF) -> DataFrame:
    return fleet.records_today(_m(spark, tables), as_of)


def files_processed(spark: SparkSession, tables: str) -> DataFrame:
    configure(spark)
    return fleet.files_processed(_registry(spark, tables))


def records_per_hour(spark: SparkSession, tables: str, as_of: str = DAILY_AS_OF, hours: int = 24) -> DataFrame:
    return fleet.records_per_hour(_m(spark, tables), as_of, hours)


def records_per_day(spark: SparkSession, tables: str, as_of: str = MONTHLY_AS_OF, days: int = 30) -> DataFrame:
    return fleet.records_per_day(_m(spark, tables), as_of, days)


def active_ships_today(spark: SparkSession, tables: str, as_of: str = DAILY_AS_OF) -> DataFrame:
    return fleet.active_ships_today(_m(spark, tables), as_of)


def active_ships_per_day(spark: SparkSession, tables: str, as_of: str = MONTHLY_AS_OF, days: int = 30) -> DataFrame:
    return fleet.active_ships_per_day(_m(spark, tables), as_of, days)


def top_ships(spark: SparkSession, tables: str, as_of: str = MONTHLY_AS_OF, days: int = 30, k: int = 20) -> DataFrame:
    return fleet.top_ships(_m(spark, tables), as_of, days, k)


def ship_positions(spark: SparkSession, tables: str, as_of: str = DAILY_AS_OF, days: int = 1) -> DataFrame:
    return fleet.ship_positions(_m(spark, tables), as_of, days)


def latest_rows(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    return fleet.latest_rows(_m(spark, tables), n)


def rows_per_ship(spark: SparkSession, tables: str) -> DataFrame:
    return fleet.rows_per_ship(_m(spark, tables))


def lag_per_ship(spark: SparkSession, tables: str) -> DataFrame:
    return fleet.lag_per_ship(_m(spark, tables))


# ---- dashboards --------------------------------------------------------------------

def explore_measures(spark: SparkSession, tables: str) -> DataFrame:
    """The ten dashboard measures by ship, type and event day."""
    return metrics.explore(_m(spark, tables), ["source_id", "measurement"], grain="day")


def slice_measurements(spark: SparkSession, tables: str) -> DataFrame:
    """Two ships' GPS readings of 10-20 June within 45 degrees of the equator."""
    return metrics.slice_measurements(
        _m(spark, tables),
        start="2025-06-10 00:00:00",
        end="2025-06-20 00:00:00",
        sources=["ship-00000", "ship-00001"],
        measurements=["gps"],
        lat_range=(-45.0, 45.0),
    )


def fleet_summary(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.fleet_summary(_m(spark, tables))


def measure_sums(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.measure_sums(_m(spark, tables))


def kpi_comparison(spark: SparkSession, tables: str, as_of: str = KPI_AS_OF, days: int = 7) -> DataFrame:
    return metrics.kpi_comparison(_m(spark, tables), as_of=as_of, days=days)


def kpi_sparkline(spark: SparkSession, tables: str, as_of: str = KPI_AS_OF, days: int = 7) -> DataFrame:
    return metrics.kpi_sparkline(_m(spark, tables), as_of=as_of, days=days)


def daily_volume(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.daily_volume(_m(spark, tables))


def daily_speed_stats(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.daily_speed_stats(_m(spark, tables))


def top_sources(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.top_sources(_m(spark, tables))


def top_measurements(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.top_measurements(_m(spark, tables))


def top_files(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.top_files(_m(spark, tables))


def speed_by_measurement(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.speed_by_measurement(_m(spark, tables))


def ranked_sources(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.ranked_sources(_m(spark, tables))


def grouped_table(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.grouped_table(_m(spark, tables))


def speed_histogram(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.speed_histogram(_m(spark, tables))


# ---- health ------------------------------------------------------------------------

def fleet_health_daily(spark: SparkSession, tables: str) -> DataFrame:
    return health.fleet_health_daily(_m(spark, tables))


def duplicate_readings_report(spark: SparkSession, tables: str) -> DataFrame:
    return health.duplicate_readings_report(_m(spark, tables))


def ship_silence_gaps(spark: SparkSession, tables: str) -> DataFrame:
    return health.ship_silence_gaps(_m(spark, tables))


def reading_quality_by_ship(spark: SparkSession, tables: str) -> DataFrame:
    return health.reading_quality_by_ship(_m(spark, tables))


def ship_daily_distance(spark: SparkSession, tables: str) -> DataFrame:
    return health.ship_daily_distance(_m(spark, tables))


def nearest_ships(spark: SparkSession, tables: str) -> DataFrame:
    return proximity.nearest_ships(_m(spark, tables))


def file_status_daily(spark: SparkSession, tables: str) -> DataFrame:
    configure(spark)
    return health.file_status_daily(spark.read.parquet(table_path(tables, "file_status")))


def ingest_lag_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    listing = read_landing_files(spark, tables).select("file_key", "size", "modified_at")
    return health.ingest_lag_by_hour(listing, _m(spark, tables))


def dead_letter_backlog(spark: SparkSession, tables: str) -> DataFrame:
    listing = read_landing_files(spark, tables).select("file_key", "size")
    return lifecycle.dead_letter_backlog(listing, _attempts(spark, tables), _registry(spark, tables))


def approx_active_ships_per_day(spark: SparkSession, tables: str) -> DataFrame:
    return health.approx_active_ships_per_day(_m(spark, tables))


def approx_distinct_files_per_day(spark: SparkSession, tables: str) -> DataFrame:
    return health.approx_distinct_files_per_day(_m(spark, tables))


def approx_lag_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return health.approx_lag_quantiles(_m(spark, tables))


# ---- audits ------------------------------------------------------------------------

def audit_latency(spark: SparkSession, tables: str, as_of: str = DAILY_AS_OF) -> DataFrame:
    return audit.audit_latency(_m(spark, tables), as_of)


def audit_concurrency(spark: SparkSession, tables: str) -> DataFrame:
    return audit.audit_concurrency(_m(spark, tables))


def audit_volume(spark: SparkSession, tables: str) -> DataFrame:
    return audit.audit_volume(_m(spark, tables))


def audit_completeness(spark: SparkSession, tables: str) -> DataFrame:
    return audit.audit_completeness(_m(spark, tables), _registry(spark, tables))


def audit_file_sizes(spark: SparkSession, tables: str) -> DataFrame:
    configure(spark)
    return audit.audit_file_sizes(spark, table_path(tables, "measurements"))


def audit_schema(spark: SparkSession, tables: str) -> DataFrame:
    configure(spark)
    stored = spark.read.option("mergeSchema", "true").parquet(table_path(tables, "measurements")).columns
    return audit.audit_schema(spark, stored)


def audit_report(spark: SparkSession, tables: str, as_of: str = DAILY_AS_OF) -> DataFrame:
    m = _m(spark, tables)
    path = table_path(tables, "measurements")
    stored = spark.read.option("mergeSchema", "true").parquet(path).columns
    return audit.audit_report(spark, m, _registry(spark, tables), path, stored, as_of)


# ---- landing zone and messages -----------------------------------------------------

def read_landing_files(spark: SparkSession, tables: str) -> DataFrame:
    configure(spark)
    return landing_table(spark, table_path(tables, "landing_files"))


def parse_landing_records(spark: SparkSession, tables: str) -> DataFrame:
    return records.parse_records(_landing(spark, tables))


def classify_landing_files(spark: SparkSession, tables: str) -> DataFrame:
    return records.classify_files(_landing(spark, tables))


def filter_valid_records(spark: SparkSession, tables: str) -> DataFrame:
    return records.filter_valid_records(_landing(spark, tables))


def flatten_records(spark: SparkSession, tables: str, recorded_at: str = LOAD_TIME) -> DataFrame:
    return records.flatten_records(_landing(spark, tables), recorded_at)


def landing_schema_profile(spark: SparkSession, tables: str) -> DataFrame:
    return records.profile_fields(_landing(spark, tables))


def parse_file_keys(spark: SparkSession, tables: str) -> DataFrame:
    return lifecycle.parse_file_keys(read_landing_files(spark, tables).drop("content"))


def parse_notifications(spark: SparkSession, tables: str) -> DataFrame:
    configure(spark)
    return _parse_notifications(_notifications(spark, tables)).drop("published_at", "source_bucket")


def skip_processed_files(spark: SparkSession, tables: str) -> DataFrame:
    listing = read_landing_files(spark, tables).select("file_key", "size", "modified_at")
    return lifecycle.skip_processed(listing, _registry(spark, tables))


def purge_committed_files(spark: SparkSession, tables: str) -> DataFrame:
    listing = read_landing_files(spark, tables).select("file_key", "size")
    return lifecycle.purge_committed(listing, _registry(spark, tables))


def expire_landing_files(spark: SparkSession, tables: str, as_of: str = DAILY_AS_OF, ttl_days: int = 1) -> DataFrame:
    listing = read_landing_files(spark, tables).select("file_key", "modified_at")
    return lifecycle.expire_landing(listing, as_of, ttl_days)


def reconcile_orphans(spark: SparkSession, tables: str) -> DataFrame:
    listing = read_landing_files(spark, tables).select("file_key", "size")
    return lifecycle.reconcile_orphans(listing, _registry(spark, tables), _attempts(spark, tables))


def route_attempts(spark: SparkSession, tables: str) -> DataFrame:
    """Settle every attempt and append the dead letters to a ``dead_letters`` table."""
    configure(spark)
    attempts = _attempts(spark, tables)
    routed = lifecycle.route_attempts(attempts).checkpoint()
    wh = _warehouse(spark, tables, "route-attempts")
    wh.append(lifecycle.dead_letters(routed, attempts), "dead_letters")
    return routed


def message_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    configure(spark)
    return lifecycle.message_outcomes(_notifications(spark, tables), _attempts(spark, tables))


def landing_backlog_by_ship(spark: SparkSession, tables: str) -> DataFrame:
    listing = read_landing_files(spark, tables).select("file_key", "size", "modified_at")
    return lifecycle.landing_backlog_by_ship(listing, _registry(spark, tables))


def queue_depth_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    configure(spark)
    return lifecycle.queue_depth_by_hour(_notifications(spark, tables), _attempts(spark, tables))


def ingest_outages_by_ship(spark: SparkSession, tables: str, until: str = OUTAGES_UNTIL) -> DataFrame:
    configure(spark)
    return faults.ingest_outages(_notifications(spark, tables), _attempts(spark, tables), until)


def overlapping_uploads(spark: SparkSession, tables: str) -> DataFrame:
    return faults.overlapping_uploads(_m(spark, tables))


def trace_files(spark: SparkSession, tables: str) -> DataFrame:
    listing = read_landing_files(spark, tables).select("file_key", "modified_at")
    messages = _parse_notifications(_notifications(spark, tables))
    return lifecycle.trace_files(messages, _attempts(spark, tables), listing, _registry(spark, tables), _m(spark, tables))


def plan_output_partitions(spark: SparkSession, tables: str) -> DataFrame:
    listing = read_landing_files(spark, tables).select("file_key", "size")
    return lifecycle.plan_output_partitions(lifecycle.skip_processed(listing, _registry(spark, tables)))


# ---- warehouse ---------------------------------------------------------------------

def scan_measurements(spark: SparkSession, tables: str) -> DataFrame:
    return _m(spark, tables)


def register_sql_tables(spark: SparkSession, tables: str) -> DataFrame:
    configure(spark)
    return register_tables(spark, Warehouse(root=tables))


def write_clustered_measurements(spark: SparkSession, tables: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite the table clustered by (event_ts, source_id) into a new folder and read it back.

    Merges the small files that frequent ingest runs leave into files of about 256 MB.
    """
    m = _m(spark, tables)
    out = work_dir(spark, "clustered") + "/measurements.parquet"
    n = m.count()
    write_clustered(m, out, max(1, -(-n // rows_per_file)), mode="overwrite", count=n)
    return _scan(spark, out)


# ---- ingest ------------------------------------------------------------------------

def ingest_landing_batch(spark: SparkSession, tables: str, recorded_at: str = LOAD_TIME) -> DataFrame:
    wh = _warehouse(spark, tables, "ingest")
    statuses = ingest.ingest_files(spark, _landing(spark, tables), wh, recorded_at)
    return statuses.select("file_key", "status", "records", "rejected", "rows_added")


def merge_new_measurements(spark: SparkSession, tables: str, recorded_at: str = LOAD_TIME) -> DataFrame:
    """The rows one ingest run appends (the run's own folder holds exactly them)."""
    wh = _warehouse(spark, tables, "merge")
    ingest.ingest_files(spark, _landing(spark, tables), wh, recorded_at)
    appended = wh.table(spark, "measurements")
    if appended is None:
        return spark.createDataFrame([], _m(spark, tables).schema)
    return _scan(spark, wh.path("measurements"))


def mark_processed(spark: SparkSession, tables: str, recorded_at: str = LOAD_TIME) -> DataFrame:
    """The registry after an ingest run: the given rows plus each newly committed key once."""
    wh = _warehouse(spark, tables, "register")
    ingest.ingest_files(spark, _landing(spark, tables), wh, recorded_at)
    return wh.registry(spark)


def ingest_late_files(spark: SparkSession, tables: str, recorded_at: str = LOAD_TIME) -> DataFrame:
    wh = _warehouse(spark, tables, "late")
    return ingest.ingest_late_files(spark, _landing(spark, tables), wh, recorded_at)


def backfill_in_rounds(spark: SparkSession, tables: str, recorded_at: str = LOAD_TIME) -> DataFrame:
    wh = _warehouse(spark, tables, "backfill")
    return ingest.backfill_in_rounds(spark, _landing(spark, tables), wh, recorded_at, round_size=100)


def ingest_from_notifications(spark: SparkSession, tables: str, recorded_at: str = LOAD_TIME) -> DataFrame:
    wh = _warehouse(spark, tables, "messages")
    return ingest.ingest_from_notifications(
        spark, _notifications(spark, tables), _landing(spark, tables), wh, recorded_at
    )


def drain_message_queue(spark: SparkSession, tables: str, recorded_at: str = LOAD_TIME) -> DataFrame:
    wh = _warehouse(spark, tables, "queue")
    return ingest.drain_message_queue(
        spark, _notifications(spark, tables), _attempts(spark, tables), _landing(spark, tables), wh, recorded_at
    )


def salvage_unreadable_files(spark: SparkSession, tables: str, recorded_at: str = LOAD_TIME) -> DataFrame:
    wh = _warehouse(spark, tables, "salvage")
    return ingest.salvage_unreadable_files(spark, _landing(spark, tables), wh, recorded_at)


def keep_extra_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Store what the fact table has no column for; registered files count, too."""
    return extra_fields.keep_extra_fields(spark, _landing(spark, tables), _warehouse(spark, tables, "extra-fields"))


# ---- streams -----------------------------------------------------------------------

def _table_stream(spark: SparkSession, tables: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """A table under ``tables``, a file or a folder of them, as a stream of its Parquet files.

    Without ``max_files``, a micro-batch is bounded by its bytes. Each has a fixed cost, so one for
    every small file would take far longer than the rows do.
    """
    bound = ("maxBytesPerTrigger", 256 << 20) if max_files is None else ("maxFilesPerTrigger", max_files)
    reader = spark.readStream.schema(schema).option(*bound).option("maxFileAge", "100000d")
    path = table_path(tables, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables)


def stream_records_per_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Run the hourly count stream over the measurements table until it is drained."""
    configure(spark)
    run = work_dir(spark, "stream-hours")
    query = records_per_hour_stream(
        _table_stream(spark, tables, "measurements", MEASUREMENTS_SCHEMA), f"{run}/result", f"{run}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.parquet(f"{run}/result")


def stream_active_ships_per_minute(spark: SparkSession, tables: str) -> DataFrame:
    """Run the ships-per-load-minute stream over the measurements table until it is drained."""
    configure(spark)
    run = work_dir(spark, "stream-minutes")
    query = ships_per_minute_stream(
        _table_stream(spark, tables, "measurements", MEASUREMENTS_SCHEMA), f"{run}/result", f"{run}/checkpoint"
    )
    query.awaitTermination()
    return ships_per_minute_total(spark, f"{run}/result")


def stream_file_status_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Run the file-status stream over the landing listing until it is drained."""
    configure(spark)
    wh = _warehouse(spark, tables, "stream-status")
    query = file_status_counts_stream(
        spark, _table_stream(spark, tables, "landing_files", LANDING_SCHEMA), wh, wh.root + "/checkpoint"
    )
    query.awaitTermination()
    return status_counts_total(spark, wh)


def ingest_announced_stream(spark: SparkSession, tables: str, recorded_at: str = LOAD_TIME) -> DataFrame:
    """Run the stream of messages and uploads over both tables until they are drained.

    The rows of a table may be in any order, so they may be as late as the month they span.
    """
    configure(spark)
    wh = _warehouse(spark, tables, "stream-announced")
    query = announced_stream(
        spark,
        _table_stream(spark, tables, "notifications", NOTIFICATIONS_SCHEMA, max_files=100),
        _table_stream(spark, tables, "landing_files", LANDING_SCHEMA, max_files=100),
        _landing(spark, tables),
        wh,
        wh.root + "/checkpoint",
        lateness="31 days",
        recorded_at=dt.datetime.fromisoformat(recorded_at),
    )
    query.awaitTermination()
    return announced_files(spark, wh)

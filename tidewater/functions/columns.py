"""Scalar column expressions, all built-in so they stay inside whole-stage codegen."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.schema import KNOWN_MEASUREMENTS


def built_once(build: Callable[[], list[Column]]) -> Callable[[], list[Column]]:
    """Keep the columns that ``build`` returns, which must only name their inputs.

    Each function in a column is a call to the JVM. A stream that parses JSON would spend more
    time on these calls than on a small micro-batch.
    """
    kept: dict[str, object] = {}

    @wraps(build)
    def columns() -> list[Column]:
        if "columns" not in kept or kept["jvm"] is not SparkContext._jvm:
            kept.update(columns=build(), jvm=SparkContext._jvm)
        return kept["columns"]

    return columns


def as_of_ts(as_of: str | dt.datetime | None) -> Column:
    """A report time as a timestamp literal (session time zone, UTC after configure).

    Kept a literal so comparisons against it are folded and pushed to the Parquet scan.
    ``None`` means the current time.
    """
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(as_of)).cast("timestamp")


def today(as_of: str | dt.datetime | None) -> Column:
    """The UTC calendar date of the report time."""
    return F.to_date(as_of_ts(as_of))


def event_ts_from_text(text: Column) -> Column:
    """ISO-8601 text (``Z`` or numeric offset, fractions kept) as a UTC instant, NULL if unparseable."""
    # a time of day alone would be read as today's
    return F.when(text.rlike(r"^\s*\d{4}-"), F.try_to_timestamp(text))


def written_date(text: Column) -> Column:
    """The calendar date as written in the timestamp text, ignoring its offset."""
    return text.try_cast("date")


def lag_seconds(later: str | Column = "recorded_at", earlier: str | Column = "event_ts") -> Column:
    """Ingestion lag: whole epoch seconds of ``later`` minus those of ``earlier``."""
    return F.unix_seconds(F.col(later) if isinstance(later, str) else later) - F.unix_seconds(
        F.col(earlier) if isinstance(earlier, str) else earlier
    )


def key_source_id(key: Column) -> Column:
    """Ship of a landing key: the text before the first '/', or the whole key."""
    return F.substring_index(key, "/", 1)


def key_measurement(key: Column) -> Column:
    """Measurement type named in a landing key, as a producer republishes it.

    Take the text after the first '/', drop a leading ``{source_id}_``, keep the text
    before the next '_'. A type outside ``KNOWN_MEASUREMENTS`` becomes the first known one.
    """
    has_slash = F.instr(key, "/") > 0
    name = F.when(has_slash, F.substring(key, F.instr(key, "/") + 1, F.length(key))).otherwise(key)
    prefix = F.concat(key_source_id(key), F.lit("_"))
    rest = F.when(
        F.startswith(name, prefix), F.substring(name, F.length(prefix) + 1, F.length(name))
    ).otherwise(name)
    parsed = F.substring_index(rest, "_", 1)
    return F.when(parsed.isin(*KNOWN_MEASUREMENTS), parsed).otherwise(F.lit(KNOWN_MEASUREMENTS[0]))

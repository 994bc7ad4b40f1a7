"""Named measures of the measurements table, as used by dashboards and KPIs.

Each entry builds a fresh aggregate ``Column``; all ignore NULLs and compare text exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURES: dict[str, Callable[[], Column]] = {
    "total_rows": lambda: F.count(F.lit(1)),
    "distinct_files": lambda: F.count_distinct("file_key"),
    "distinct_measurements": lambda: F.count_distinct("measurement"),
    "distinct_sources": lambda: F.count_distinct("source_id"),
    "avg_speed_knots": lambda: F.avg("speed_knots"),
    "min_speed_knots": lambda: F.min("speed_knots"),
    "max_speed_knots": lambda: F.max("speed_knots"),
    "avg_latitude": lambda: F.avg("latitude"),
    "avg_longitude": lambda: F.avg("longitude"),
    "distinct_event_timestamps": lambda: F.count_distinct("event_ts"),
    "latitude_sum": lambda: F.sum("latitude"),
    "longitude_sum": lambda: F.sum("longitude"),
    "speed_knots_sum": lambda: F.sum("speed_knots"),
}

# The ten measures shown on the dashboards, in display order.
DASHBOARD_MEASURES = (
    "total_rows",
    "distinct_files",
    "distinct_measurements",
    "distinct_sources",
    "avg_speed_knots",
    "min_speed_knots",
    "max_speed_knots",
    "avg_latitude",
    "avg_longitude",
    "distinct_event_timestamps",
)

# Source column and aggregate kind of each measure, for filtered (conditional) forms.
_MEASURE_PARTS: dict[str, tuple[str, str | None]] = {
    "total_rows": ("count", None),
    "distinct_files": ("count_distinct", "file_key"),
    "distinct_measurements": ("count_distinct", "measurement"),
    "distinct_sources": ("count_distinct", "source_id"),
    "avg_speed_knots": ("avg", "speed_knots"),
    "min_speed_knots": ("min", "speed_knots"),
    "max_speed_knots": ("max", "speed_knots"),
    "avg_latitude": ("avg", "latitude"),
    "avg_longitude": ("avg", "longitude"),
    "distinct_event_timestamps": ("count_distinct", "event_ts"),
    "latitude_sum": ("sum", "latitude"),
    "longitude_sum": ("sum", "longitude"),
    "speed_knots_sum": ("sum", "speed_knots"),
}


def measure_columns(
    names: Iterable[str | tuple[str, Column]], grouped_by: Iterable[str] = ()
) -> list[Column]:
    """Aggregate columns for named measures; a ``(name, Column)`` pair adds a custom one.

    A distinct count of a column the rows are grouped by is 1 (0 for the NULL group); it is
    written as such, so Spark does not multiply every row for that distinct aggregate.
    """
    keys = set(grouped_by)
    out = []
    for item in names:
        if isinstance(item, tuple):
            name, column = item
            out.append(column.alias(name))
            continue
        kind, column = _MEASURE_PARTS.get(item, (None, None))
        if kind == "count_distinct" and column in keys:
            out.append(F.max(F.col(column).isNotNull().cast("bigint")).alias(item))
        else:
            out.append(MEASURES[item]().alias(item))
    return out


def is_count(name: str) -> bool:
    """Whether a measure counts rows or values (0 over no rows, never NULL)."""
    return _MEASURE_PARTS[name][0] in ("count", "count_distinct")

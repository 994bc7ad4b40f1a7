"""Column expressions shared by the operators: time arithmetic, key parsing, measures."""

from tidewater.functions.columns import (
    as_of_ts,
    event_ts_from_text,
    key_measurement,
    key_source_id,
    lag_seconds,
    written_date,
)
from tidewater.functions.measures import DASHBOARD_MEASURES, MEASURES, measure_columns

__all__ = [
    "as_of_ts",
    "event_ts_from_text",
    "key_measurement",
    "key_source_id",
    "lag_seconds",
    "written_date",
    "MEASURES",
    "DASHBOARD_MEASURES",
    "measure_columns",
]

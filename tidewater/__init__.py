"""tidewater: fleet telemetry ingest and analytics on Spark.

Ships upload JSON files of readings to a landing zone. tidewater validates and
flattens them into a clustered Parquet fact table (``measurements``), keeps a
registry of ingested file keys (``processed_files``) so replays are harmless,
and answers fleet activity, dashboard and audit questions over that table.

Every operator is a DataFrame function built from Spark's own operators, so the
same code runs on a laptop and on a cluster.
"""

from tidewater.session import configure

__all__ = ["configure"]

"""Sources and sinks: landing tables, dated snapshots, logs and stored tables."""

from storewright.sources.files import (
    MissingSource,
    latest_snapshot,
    newest_by_name,
    path_exists,
    scan_csv_log,
    scan_json_snapshot,
    scan_parquet,
    sink_csv_append,
    sink_json_snapshots,
    sink_log_append,
)
from storewright.sources.landing import landing_path, read_landing
from storewright.sources.versions import replace_periods, replace_table

__all__ = [
    "MissingSource",
    "landing_path",
    "latest_snapshot",
    "newest_by_name",
    "path_exists",
    "read_landing",
    "replace_periods",
    "replace_table",
    "scan_csv_log",
    "scan_json_snapshot",
    "scan_parquet",
    "sink_csv_append",
    "sink_json_snapshots",
    "sink_log_append",
]

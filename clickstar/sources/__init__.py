"""Sources and sinks: typed readers of the shop's tables, the CSV export
parser, and the table store used by the warehouse jobs."""
from clickstar.sources.store import (
    TableStore,
    materialize,
    new_run_dir,
    shared_dir,
)
from clickstar.sources.tables import (
    CSV_LINE_SCHEMA,
    LATE_EVENT_SCHEMA,
    RAW_EVENT_COLUMNS,
    RAW_EVENT_SCHEMA,
    read_csv_lines,
    read_late_events,
    read_shop_events,
    table_path,
)

__all__ = [
    "CSV_LINE_SCHEMA",
    "LATE_EVENT_SCHEMA",
    "RAW_EVENT_COLUMNS",
    "RAW_EVENT_SCHEMA",
    "TableStore",
    "materialize",
    "new_run_dir",
    "read_csv_lines",
    "read_late_events",
    "read_shop_events",
    "shared_dir",
    "table_path",
]

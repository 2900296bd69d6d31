"""Raw inputs, fixed schemas and table storage."""

from salesmart.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from salesmart.sources.raw import RawTables, read_csv, read_raw
from salesmart.sources.tables import (
    TableStore,
    checkpoint_dir,
    clear_work,
    materialize,
    read_table,
    stamp_load,
    work_root,
    write_table,
)

__all__ = [
    "RAW_SCHEMAS",
    "RAW_TABLES",
    "RawTables",
    "TableStore",
    "read_csv",
    "read_raw",
    "read_table",
    "stamp_load",
    "work_root",
    "write_table",
    "checkpoint_dir",
    "clear_work",
    "materialize",
]

"""Writers: whole-table replacement, append-only tables, numbered change batches,
CSV export, and the store location they write under."""

from statusflow.sinks.store import (
    store_location,
    replace_table,
    append_table,
    write_change_batch,
    export_csv,
    materialize,
    new_run_folder,
)

__all__ = [
    "store_location",
    "replace_table",
    "append_table",
    "write_change_batch",
    "export_csv",
    "materialize",
    "new_run_folder",
]

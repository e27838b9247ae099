"""Reusable DataFrame -> DataFrame steps."""

from statusflow.operators.changes import value_changes
from statusflow.operators.filters import facet_filter, membership, not_contains, trailing_window
from statusflow.operators.latest import (
    distinct_messages,
    first_landing,
    latest_per_key,
    newest_run,
    newest_run_per_group,
)
from statusflow.operators.summaries import count_by, distinct_values, preview, row_count, top_k
from statusflow.operators.upsert import fold_change_batches, row_fingerprint

__all__ = [
    "count_by",
    "distinct_messages",
    "distinct_values",
    "facet_filter",
    "first_landing",
    "fold_change_batches",
    "latest_per_key",
    "membership",
    "newest_run",
    "newest_run_per_group",
    "not_contains",
    "preview",
    "row_count",
    "row_fingerprint",
    "top_k",
    "trailing_window",
    "value_changes",
]

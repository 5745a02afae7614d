"""Reading input tables and publishing results."""

from treadmark.sources.tables import Tables, read_table
from treadmark.sources.sinks import (
    append_typed, replace_partition, replace_snapshot_slice, replace_table,
)

__all__ = ["Tables", "read_table", "append_typed", "replace_partition",
           "replace_snapshot_slice", "replace_table"]

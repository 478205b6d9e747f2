"""Reading and writing the pipeline's tables."""

from fleetlake.sources.tables import TableRoot, read_table, write_table

__all__ = ["TableRoot", "read_table", "write_table"]

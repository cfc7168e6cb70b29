"""Sources and sinks: Parquet tables, export ingest and staging, workbooks and CSV."""

from pubrecon.sources.ingest import file_order, ingest_primary, ingest_secondary, quarantined
from pubrecon.sources.tables import Tables, read_table

__all__ = ["Tables", "file_order", "ingest_primary", "ingest_secondary", "quarantined", "read_table"]

"""Readers and writers: input tables, delimited text, reports and line files."""
from pricepulse.sources.quoted import UnpairedQuotesError, quoted_records, read_quoted
from pricepulse.sources.tables import Tables, read_table
from pricepulse.sources.versions import latest_version, publish_version

__all__ = [
    "Tables", "UnpairedQuotesError", "latest_version", "publish_version",
    "quoted_records", "read_quoted", "read_table",
]

"""Readers and writers: tables with declared schemas, partitions, files."""

from tidepool.sources.tables import SCHEMAS, read_table
from tidepool.sources.files import write_csv, write_parquet, write_json, write_text_records

__all__ = ["SCHEMAS", "read_table", "write_csv", "write_parquet", "write_json", "write_text_records"]

"""Readers and writers: the Parquet tables, delivered CSV files and in-memory lines."""

from gridpulse.sources.tables import read_table, load_tables
from gridpulse.sources.csv_files import (
    read_csv,
    read_feed_csv,
    write_csv,
    write_csv_files,
    write_single_csv,
    rebalance,
)
from gridpulse.sources.lines import from_lines

__all__ = [
    "read_table",
    "load_tables",
    "read_csv",
    "read_feed_csv",
    "write_csv",
    "write_csv_files",
    "write_single_csv",
    "rebalance",
    "from_lines",
]

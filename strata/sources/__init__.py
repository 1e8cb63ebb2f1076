"""Readers and writers: line files, JSON, CSV, page counts, keyed tables, streams."""

from strata.sources.files import (
    read_comments,
    read_csv,
    read_json_lines,
    read_pagecount_files,
    read_text,
    rebalance_files,
    write_csv,
    write_json,
    write_text,
)
from strata.sources.streams import read_message_stream, read_table_stream
from strata.sources.tables import (
    DuplicateKeyError,
    read_keyed_table,
    upsert_keyed_table,
    write_keyed_table,
)

__all__ = [
    "DuplicateKeyError",
    "read_comments",
    "read_csv",
    "read_json_lines",
    "read_keyed_table",
    "read_message_stream",
    "read_pagecount_files",
    "read_table_stream",
    "read_text",
    "rebalance_files",
    "upsert_keyed_table",
    "write_csv",
    "write_json",
    "write_keyed_table",
    "write_text",
]

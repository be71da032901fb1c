"""Readers and writers for the raw extracts and the stored model tables."""

from tillroll.sources.extracts import (
    Extracts,
    extract_path,
    landing_pattern,
    load_tables,
    read_extract,
    read_table,
    reset_tables,
    write_extract,
)
from tillroll.sources.schemas import EXTRACTS

__all__ = [
    "EXTRACTS",
    "Extracts",
    "extract_path",
    "landing_pattern",
    "load_tables",
    "read_extract",
    "read_table",
    "reset_tables",
    "write_extract",
]

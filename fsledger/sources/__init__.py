"""Readers for crawl inventories, crawl text, duplicate reports and folder tables."""
from fsledger.sources.inventory import (
    conform_inventory,
    read_table,
    scan_duplicates_report,
    scan_lenient,
    write_inventory_csv,
)

__all__ = [
    "conform_inventory",
    "read_table",
    "scan_duplicates_report",
    "scan_lenient",
    "write_inventory_csv",
]

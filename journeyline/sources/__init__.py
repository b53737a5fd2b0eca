"""Readers and writers: declared-schema scans, raw CSV exports, JSON lines,
the named-table store and JDBC."""

from journeyline.sources.tables import read_declared, read_table, scan_pixel, scan_tenants

__all__ = ["read_declared", "read_table", "scan_pixel", "scan_tenants"]

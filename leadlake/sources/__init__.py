"""Readers and writers for workbooks, CSV exports, tables, change feeds and progress markers."""

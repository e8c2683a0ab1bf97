"""Readers and writers for tables, crawl folders, list files, CSV files and job output."""

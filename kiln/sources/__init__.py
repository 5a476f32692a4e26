"""Batch readers: tables, text files, CSV exports, word lists, file listings, JDBC."""

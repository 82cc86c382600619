"""Readers and writers: stored tables, raw delivery lines, parsers, listings and the table store."""

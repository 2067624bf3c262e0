"""Readers and parsers for source data: trip ledgers, station feeds and weather downloads."""

"""Readers: typed tables, landed feed files and the feed parsers."""

"""Readers for the star schema, the purchase export and the click-event log."""

from basketcast.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]

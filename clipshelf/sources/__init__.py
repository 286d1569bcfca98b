"""Readers and writers for input tables, the store, CSV files, landed JSON and the media folder."""

"""Readers and writers: input tables, CSV exports, reports and the upsertable table."""

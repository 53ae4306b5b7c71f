"""Readers and writers: input tables, dated snapshots, CSV landing, the weather archive and the SQL catalog."""

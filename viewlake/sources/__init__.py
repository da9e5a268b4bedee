"""Readers and writers: input tables, landing folders, sinks."""

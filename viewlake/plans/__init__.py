"""Whole jobs: read inputs, write tables, return what was written."""

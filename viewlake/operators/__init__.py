"""Batch transformations and reports: ``DataFrame -> DataFrame`` functions."""

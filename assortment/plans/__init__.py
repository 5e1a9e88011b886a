"""Loads that materialise tables, the refresh entry points, and the jobs."""

"""Profiling and aggregation of the cost-of-living table."""

"""Indicator time series, regions and airports from downloaded map files."""

"""Chart data for date-based aggregates, time series and vector statistics."""

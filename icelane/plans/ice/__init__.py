"""Reports on the stored ice time series, one per region."""

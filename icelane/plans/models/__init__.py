"""Models fitted to the stored tables: robust trends, gap filling, forecasts and learned weights."""

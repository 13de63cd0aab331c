"""Models trained on the stored historical data."""

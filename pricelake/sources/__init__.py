"""Data sources and sinks: file-based tables, SQL databases and price providers."""

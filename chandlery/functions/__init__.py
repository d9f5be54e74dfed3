"""General-purpose column functions and window frames."""

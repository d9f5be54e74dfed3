"""Models trained on bars and indicators, and strategy parameter search."""

"""Structured Streaming jobs that incrementally update tables from pages, candles and signals."""

"""Readers and writers: input tables, landed pages, output tables and the candle store."""

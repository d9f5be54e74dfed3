"""Schema for typed candles. Timestamps are timezone-naive UTC, and missing numeric values are null."""

KEY_COLUMNS = ("symbol", "timestamp")
OHLCV_COLUMNS = ("open", "high", "low", "close", "volume")

KEY_SCHEMA = "symbol string, timestamp timestamp_ntz"
OHLCV_SCHEMA = "open double, high double, low double, close double, volume double"

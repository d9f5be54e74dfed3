"""Market candle loading, technical indicators and strategy backtests on Apache Spark."""

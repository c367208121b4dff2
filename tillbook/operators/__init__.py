"""Operators: functions from ledger DataFrames to a result DataFrame, built
from Spark's built-in expressions.  Each module groups one area (summaries,
forecasts, trends, anomalies, budgets, cash flow, listings, categorizing,
ingest, quality checks, sketches, hierarchy, history replays, learned
models, dimension merges, the generator) and carries DuckDB statements of
its results used as test oracles."""

"""Readers: schema-checked scans of a ledger folder (Parquet or JDBC) and the
bank-statement line parser."""

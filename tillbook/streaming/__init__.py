"""Structured Streaming jobs over arriving transactions, statement files and
signup requests, with per-batch idempotent output."""

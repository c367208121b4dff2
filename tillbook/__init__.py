"""tillbook: household-ledger analytics on Spark.

Every job answers for all users at once: ``user_id`` is part of every grouping
key and every result, so one user's answer is a filter on the full result.
Operators are functions from DataFrames to a DataFrame built from Spark's
built-in expressions; the ``plans`` package wires them to stored tables.
"""

__version__ = "0.1.0"

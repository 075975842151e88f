"""chainrisk: transaction risk analytics for account-based chains, built on Spark.

Every operator is a function from DataFrames to a DataFrame, so jobs compose with
``DataFrame.transform`` and stay one lazy Catalyst plan until an action runs.

Layout:
    functions/  column expressions (units, rule builders, text rendering, hashing)
    sources/    table readers and writers (Parquet, JSON, CSV, landed blocks, run tables)
    operators/  table-level operators (validation, features, scoring, privacy, models, monitoring)
    plans/      whole jobs over a folder of tables, one per named query
    streaming/  Structured Streaming versions of landing, scoring, refresh and alerting
"""

__version__ = "0.1.0"

"""ledgerwatch: a Spark-native transaction-risk engine.

Mobile-money transactions are replayed from a CSV export into JSON landing
files, loaded into an append-only raw table of JSON text, typed, enriched with
per-sender behavioural features (rolling average amount, hourly velocity,
balance drain ratio), assigned one of six risk levels and kept in a scored
fact table that is refreshed incrementally.  Quality checks, KPI and
distribution reports, and streaming variants of ingest and scoring sit on top.

Every job is expressed with DataFrames so that Catalyst plans it and the work
runs on executors; nothing is collected to the driver.
"""

__all__ = ["schema"]

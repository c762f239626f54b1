"""flightfold: aircraft position analytics on Spark.

Raw poll snapshots are flattened into position reports and published as keyed
JSON messages; the message topic is parsed, fenced to a geographic box and
labelled with airlines, then kept as a history table (with retention) and a
latest-position table (with expiry). Dashboards, daily and hourly rollups,
track analytics and data-quality reports are DataFrame functions over those
tables, shared by batch jobs and Structured Streaming queries.
"""

__all__ = ["config", "functions", "operators", "plans", "sources", "streaming"]

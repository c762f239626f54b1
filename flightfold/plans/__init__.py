"""Runnable queries and jobs over a folder of tables: each takes (spark, tables_dir).

``tables_dir`` holds ``messages``, ``snapshots``, ``flight_logs``,
``active_flights`` and ``daily_stats`` as ``<name>.parquet``. Queries that
depend on the current time take ``as_of`` (default: the session option
``flightfold.as_of``, else the analysis time of the sample period).
"""

"""Runnable queries: each takes a session and the folder holding the tables and returns a DataFrame.

Tables are read from ``<folder>/<name>.parquet``. Queries that write (sinks,
refreshes, streams) do so in fresh folders under the session's checkpoint root
and return what they read back.
"""

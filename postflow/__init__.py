"""postflow: Spark-native ingest, cleaning and serving of social-media post records.

The package is a set of plain ``DataFrame -> DataFrame`` transforms (``operators``),
column expressions (``functions``), readers and writers (``sources``, ``sinks``),
Structured Streaming jobs (``streaming``) and runnable queries over a folder of
tables (``plans``). The same transforms serve batch jobs and streams.
"""

__version__ = "0.1.0"

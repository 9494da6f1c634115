"""Structured Streaming jobs over the message topic.

Every job is checkpointed. Sinks are exactly-once: the file sink keeps a
metadata log of committed files, and ``foreachBatch`` writers store each
micro-batch under its batch id with dynamic partition overwrite, so a
replayed batch replaces its own rows and never adds them twice.
"""

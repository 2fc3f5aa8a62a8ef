"""Product analytics for the event logs of a social app with a news feed and a messenger.

The package is a set of DataFrame -> DataFrame operators (``operators``), built on shared
column expressions (``functions``), typed readers (``sources``), idempotent writers
(``sinks``), end-to-end jobs (``plans``), Structured Streaming jobs (``streaming``) and
table-level entry points that take a folder of Parquet tables (``jobs``).
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming", "jobs"]

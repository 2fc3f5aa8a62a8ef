"""Table-level entry points: each job takes a Spark session and a folder of
``<table>.parquet`` tables (``feed_actions``, ``message_actions``, ``experiments``,
``sent_messages``, ``slice_archive``) and returns its result as a DataFrame.

Jobs that write (slice loads, the outbox, streams, quarantine) keep their tables in a
fresh folder under the session's shared ``spark.checkpoint.dir`` and return what they
read back. Reference SQL for DuckDB, where a job's result can be stated in SQL, sits
beside the job as a ``*_SQL`` constant over views named like the tables.
"""

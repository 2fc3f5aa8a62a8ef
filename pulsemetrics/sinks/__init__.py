"""Idempotent writers: the date-partitioned tables and the message outbox."""

"""Structured Streaming jobs: quarter-hour buckets and the alerts scored on them."""

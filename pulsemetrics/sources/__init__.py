"""Typed readers for the feed and message logs and the helper tables."""

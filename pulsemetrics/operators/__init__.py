"""DataFrame -> DataFrame operators over the feed and message logs."""

"""Structured Streaming versions of the ingest, change-feed, fragment and
monitoring jobs.  Each runs with a checkpoint so a restart after a stop
continues from the last committed batch without losing or repeating rows."""

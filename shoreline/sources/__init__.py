"""Readers and writers: raw batch files, landed API responses, run-partitioned sinks."""

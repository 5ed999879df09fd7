"""Structured Streaming jobs: incremental application ingest, case figures, order completions, uploads."""

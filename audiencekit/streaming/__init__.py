"""Structured Streaming jobs: incremental band counts, latest-version masters
kept by merge, and continuous loads of a landing folder."""

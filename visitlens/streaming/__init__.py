"""Structured Streaming versions of the rollup, the source report and scoring."""

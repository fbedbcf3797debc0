"""Composite jobs: feature tables, training, scoring and reports."""

"""Readers and writers for visit and hit logs, feature state, models and scores."""

from visitlens.sources.readers import read_hits, read_sessions, read_table
from visitlens.sources.schemas import HITS_SCHEMA, SESSIONS_SCHEMA

__all__ = ["HITS_SCHEMA", "SESSIONS_SCHEMA", "read_hits", "read_sessions", "read_table"]

"""Structured Streaming versions of the incremental attendance tallies."""

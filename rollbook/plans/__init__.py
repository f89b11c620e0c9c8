"""Composed attendance plans: the daily snapshot, history writes, runs and backfills."""

"""Structured Streaming jobs: the recurring incremental load of landed documents."""

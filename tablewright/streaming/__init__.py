"""Incremental and streaming jobs: running totals, deduplication, quarantine, merges."""

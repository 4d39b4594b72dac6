"""Incremental table maintenance: refreshes, merges, repairs and retention."""

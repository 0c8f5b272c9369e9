"""Streaming dumps that are updated incrementally as new rows or key files arrive."""

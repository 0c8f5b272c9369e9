"""Data sources and sinks: tables, SQL databases, JSON Lines folders and materialized copies."""

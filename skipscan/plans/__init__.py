"""Dump planning: index selection, key range partitioning and size estimates for each step."""

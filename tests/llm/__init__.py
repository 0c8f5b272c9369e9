"""Tests for the training-data operators. All texts, pages, URLs and chat turns are synthetic."""

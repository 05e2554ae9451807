"""Scorecard pipeline steps as DataFrame functions, independent of storage paths."""

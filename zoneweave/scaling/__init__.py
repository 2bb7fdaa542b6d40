"""Helpers for scaling joins, windows and iterative algorithms to large tables with skewed keys."""

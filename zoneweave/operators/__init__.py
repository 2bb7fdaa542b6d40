"""Analyses implemented as DataFrame transformations.

String comparisons are exact and null ids never match. Input rows are never silently deduplicated:
every duplicate is counted, and the data quality checks report where that inflates a result.
"""

"""Joins, rankings and scans that preserve parallelism under key skew."""

"""Joins, windows, rankings and aggregations that stay parallel under heavy key skew."""

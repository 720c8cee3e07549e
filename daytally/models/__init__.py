"""Lightweight models of daily values, fitted entirely with Spark aggregations."""

"""Reusable operators for jobs: skew-tolerant joins and sums, and updates to stored rows."""

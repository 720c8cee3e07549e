"""Analyses of exported table metadata: snapshots, their lineage and the data files they reference."""

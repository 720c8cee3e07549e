"""Worked uses of every job, as functions of a session and a folder of Parquet inputs.

A query that writes does so in a new warehouse under the checkpoint folder and returns what it reads
back. Beside a query stands the DuckDB SQL that states its result, as far as SQL can; the tests compare
the two.
"""

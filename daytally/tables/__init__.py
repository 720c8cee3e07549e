"""Named, versioned Parquet tables with atomic commits.

Spark writes each load to a new folder. A small commit record then lists the folders that make up the
table. Readers therefore never see a partial load, and earlier versions stay readable:

    <warehouse>/<table>/data/_load=<version>-<mode>-<token>/date=2025-05-01/part-....parquet
    <warehouse>/<table>/commits/0000000001.json

A *slice* is the data that one load wrote to one partition. Slices are immutable; a write adds new ones and
omits replaced ones from the next commit. If it replaces only some of a slice's files, the commit
lists each remaining file as a separate slice.
"""

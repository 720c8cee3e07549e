"""Corpus preparation for language model training: extraction, filtering, deduplication, packing and sharding.

The operators take DataFrames of documents (integer `doc_id` and `text`) or of pages (`url` and `html`).
Python only processes rows as Arrow batches inside tasks. Intermediate results that are reused are staged under
`spark.checkpoint.dir`.
"""

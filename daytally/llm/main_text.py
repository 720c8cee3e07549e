"""Extract article text from web pages using a wrapper (page template) inferred from all pages of each host."""

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from daytally.llm.article_slots import extract_article_text
from daytally.llm.batches import Columns, flat_map_texts, make_text_udf
from daytally.llm.html_tokens import tokenize
from daytally.llm.rows import nest_columns, unnest_columns
from daytally.llm.urls import extract_host
from daytally.llm.wrappers import Part, prune_rare_parts, generalise, build_page_wrapper
from daytally.operators.joins import join_lookup, stage_lookup

MAX_PARTS = 1000

_SALT_BUCKETS = 1024
_WRAPPERS_PER_BATCH = 256
_SCHEMA = "host string, shape long, wrapper string"


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return one row per `host`, with its `wrapper` serialised as JSON for `Part.from_json`.

    A wrapper's rarest parts are pruned once its size exceeds both `MAX_PARTS` and twice that of an average page.

    Pages with the same structure hash (`shape`) are merged map-side, so no HTML is shuffled. Each host's wrappers are
    then merged in two stages: within up to 1,024 salt buckets, then across buckets. The structure hash determines the
    merge order, so the result does not depend on partitioning.
    """
    host_pages = pages.select(extract_host("url").alias("host"), "html")
    shape_wrappers = flat_map_texts(
        host_pages, _merge_wrappers_by_shape, _SCHEMA, ["html", "host"]
    )
    salted_wrappers = _merge_wrappers_by_salt(
        shape_wrappers, F.col("shape") % _SALT_BUCKETS
    )
    return _merge_wrappers_by_salt(salted_wrappers, F.lit(0)).drop("shape")


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add or replace a `text` column with each page's article. By default, wrappers are inferred from `pages`.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and markup are removed. Character
    references are decoded, and each block becomes one line with whitespace collapsed.

    Null or empty `html` yields empty text, and long or truncated pages are parsed to the end of the input. Pages
    without a host are treated as one site, and a page whose host has no wrapper is processed on its own. If candidate
    elements tie, the first is chosen. All rows are preserved, including duplicates. Empty input returns no rows.
    """
    wrapper_lookup = stage_lookup(
        (infer_wrappers(pages) if wrappers is None else wrappers).select(
            "host", "wrapper"
        )
    )
    joined = join_lookup(
        nest_columns(pages, extract_host("url").alias("host")), wrapper_lookup, ["host"]
    )
    return unnest_columns(
        joined,
        text=make_text_udf(_extract_articles, "text string")(
            F.col("row.html"), "wrapper"
        )["text"],
    )


def _merge_wrappers_by_shape(htmls: pa.Array, hosts: pa.Array) -> Columns:
    merged: dict[tuple[str, int], Part] = {}
    for html, host in zip(
        htmls.fill_null("").to_pylist(), hosts.to_pylist(), strict=True
    ):
        wrapper = build_page_wrapper(tokenize(html))
        key = host, xxh3_64_intdigest(wrapper.pattern()) >> 1
        merged[key] = generalise(merged[key], wrapper) if key in merged else wrapper
    hosts, shapes = map(list, zip(*merged, strict=True))
    return {
        "host": hosts,
        "shape": shapes,
        "wrapper": [wrapper.to_json() for wrapper in merged.values()],
    }


def _merge_wrappers_by_salt(wrappers: DataFrame, salt: Column) -> DataFrame:
    """Merge the wrappers for each host and salt in a streaming pass. The output `shape` column holds the salt."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        merged_rows = (
            {
                "host": host,
                "shape": salt_value,
                "wrapper": _merge_wrappers(group).to_json(),
            }
            for (host, salt_value), group in groupby(rows, itemgetter("host", "lane"))
        )
        while batch_rows := list(islice(merged_rows, _WRAPPERS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows)

    partitioned = wrappers.withColumn("lane", salt).repartition("host", "lane")
    return partitioned.sortWithinPartitions("host", "lane", "shape").mapInArrow(
        merge_partition, _SCHEMA
    )


def _merge_wrappers(rows: Iterable[dict]) -> Part:
    shape_wrappers = (
        reduce(generalise, (Part.from_json(row["wrapper"]) for row in group))
        for _, group in groupby(rows, itemgetter("shape"))
    )
    return reduce(
        lambda acc, wrapper: prune_rare_parts(generalise(acc, wrapper), MAX_PARTS),
        shape_wrappers,
    )


_parse_site_wrapper = lru_cache(maxsize=128)(Part.from_json)


def _extract_articles(htmls: pa.Array, wrappers: pa.Array) -> Columns:
    pairs = zip(htmls.fill_null("").to_pylist(), wrappers.to_pylist(), strict=True)
    return {
        "text": [
            extract_article_text(
                html, _parse_site_wrapper(wrapper) if wrapper else None
            )
            for html, wrapper in pairs
        ]
    }

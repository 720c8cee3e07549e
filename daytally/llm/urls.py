"""URL filtering with explicit allow/block rules, falling back to logistic regression on character n-grams."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.llm.arrays import GOLDEN_GAMMA, mix64, run_ids
from daytally.llm.batches import make_text_udf
from daytally.llm.rows import nest_columns, unnest_columns

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_SHORTEST_GRAM, _LONGEST_GRAM = 3, 5
_TRAINING_STEPS = 400


class UrlRule(NamedTuple):
    """An allow/block rule that matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


class _SparseFeatures(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row per URL. Column 0 is the intercept term."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        margins = np.bincount(self.rows, weights[self.columns] * self.values)
        return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True, eq=False)
class UrlModel:
    """A logistic regression model. `weights` holds the intercept, followed by one weight per n-gram hash bucket."""

    weights: np.ndarray

    def block_scores(self, hosts: pa.Array, paths: pa.Array) -> np.ndarray:
        """Predict the probability that each URL should be blocked."""
        return _hash_ngrams(hosts, paths, len(self.weights) - 1).probabilities(
            self.weights
        )


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host (after the first `://`, up to `/`, `?` or `#`), or an empty string."""
    host = F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 1), F.lit(""))
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def path_of(url: Column | str) -> Column:
    """Extract the path (after the host, up to `?` or `#`), or an empty string."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def train_url_model(
    labelled_df: DataFrame,
    max_examples: int = 50_000,
    num_buckets: int = 2**18,
    l2_penalty: float = 1e-4,
) -> UrlModel:
    """Fit a model on `url` and the boolean label `blocked`, using accelerated gradient descent with an L2 penalty.

    Rows with nulls are dropped and the rest are deduplicated. If more than `max_examples` remain, that many are
    sampled by URL hash. With no training examples, every URL scores 0.5.
    """
    distinct_df = labelled_df.select("url", "blocked").dropna().distinct()
    sample_df = distinct_df.orderBy(F.xxhash64("url"), "blocked").limit(max_examples)
    hosts, paths, labels = (
        sample_df.select(extract_host("url"), path_of("url"), "blocked")
        .toArrow()
        .columns
    )
    weights = np.zeros(num_buckets + 1)
    if len(labels):
        features = _hash_ngrams(hosts, paths, num_buckets)
        active_cols, columns = np.unique(features.columns, return_inverse=True)
        weights[active_cols] = _run_gradient_descent(
            features._replace(columns=columns), labels.to_numpy(), l2_penalty
        )
    return UrlModel(weights)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `block_score` for each `url`, replacing any columns with these names.

    The longest matching rule takes precedence, and `rule` holds its host and path. Ties prefer the longer host,
    then block over allow. If no rule matches, `rule` is null and the URL is blocked if its score exceeds `threshold`.
    The rules compile to a single expression, which is suitable for up to a few hundred rules. No shuffle is needed.

    A null URL or one without `://` has an empty host and path, and is scored like any other. Long URLs are not
    truncated, duplicate rows get the same verdict, and empty input returns no rows.
    """
    model_bc = pages.sparkSession.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        lambda paths, hosts: {"score": model_bc.value.block_scores(hosts, paths)},
        "score double",
    )
    score = score_udf("path", "host")["score"]
    rule = _longest_matching_rule(rules)
    return unnest_columns(
        nest_columns(
            pages, extract_host("url").alias("host"), path_of("url").alias("path")
        ),
        host=F.col("host"),
        path=F.col("path"),
        rule=rule["name"],
        verdict=F.coalesce(
            rule["verdict"], F.when(score > threshold, BLOCK).otherwise(ALLOW)
        ),
        block_score=score,
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def precedence(rule: UrlRule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK

    def compile_rule(rule: UrlRule) -> Column:
        match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(
            match,
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    no_rule = F.lit(None).cast("struct<name: string, verdict: string>")
    return F.coalesce(
        *map(compile_rule, sorted(rules, key=precedence, reverse=True)), no_rule
    )


def _hash_ngrams(hosts: pa.Array, paths: pa.Array, num_buckets: int) -> _SparseFeatures:
    """Hash host and path n-grams into features with separate salts, scaled so a long path cannot outweigh the host."""
    entries = [
        (np.arange(len(hosts)), np.zeros(len(hosts), np.int64), np.ones(len(hosts)))
    ]
    for salt, component in enumerate([hosts, paths]):
        padded = [f"^{text}$" for text in pc.utf8_lower(component).to_pylist()]
        lengths = np.array([len(text) for text in padded])
        rows = run_ids(lengths)
        scales = (lengths * (_LONGEST_GRAM - _SHORTEST_GRAM + 1.0)) ** -0.5
        chars = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        # Map all digits to 0: numbers in URLs are mostly ids, so only their format is informative.
        chars[(chars >= ord("0")) & (chars <= ord("9"))] = ord("0")
        hashes = chars
        for length in range(2, _LONGEST_GRAM + 1):
            hashes = hashes[:-1] * GOLDEN_GAMMA + chars[length - 1 :]
            if length >= _SHORTEST_GRAM:
                starts = np.flatnonzero(rows[: len(hashes)] == rows[length - 1 :])
                columns = (mix64(mix64(hashes[starts]) + salt) % num_buckets + 1).view(
                    np.int64
                )
                entries.append((rows[starts], columns, scales[rows[starts]]))
    return _SparseFeatures(*map(np.concatenate, zip(*entries, strict=True)))


def _run_gradient_descent(
    features: _SparseFeatures, labels: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit weights with Nesterov's method. A step size of 1 is stable because each row's squared norm is about 3."""
    weights = lookahead = np.zeros(features.columns.max() + 1)
    for step in range(_TRAINING_STEPS):
        errors = (features.probabilities(lookahead) - labels) / len(labels)
        gradient = np.bincount(
            features.columns, errors[features.rows] * features.values
        )
        new_weights = (lookahead - gradient) / (1 + l2_penalty)
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights

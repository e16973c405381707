"""URL filtering with explicit allow/block rules, falling back to a trained classifier.

The classifier is a logistic regression on hashed character n-grams of the host and path. Features,
gradients and scores are computed in Spark SQL; only the fixed-size weight vector is on the driver.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxgradient.functions.sql import named_exprs, eval_once, quote
from rxgradient.llm.frames import restore_columns, stash_columns
from rxgradient.llm.training import minimise_with_adam
from rxgradient.runtime import materialize

NGRAM_SIZES = (3, 4, 5)
NUM_FEATURES = 1 << 14
MAX_TRAINING_URLS = 50_000

_REGULARISATION_STRENGTH = 1e-4
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for ``host`` and its subdomains, matching the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


def train_url_model(
    labelled_df: DataFrame,
    features: int = NUM_FEATURES,
    steps: int = 25,
    max_urls: int = MAX_TRAINING_URLS,
) -> list[float]:
    """Train on a small table of ``url`` and ``blocked``, and return the weights, intercept first.

    Samples the ``max_urls`` distinct rows with the lowest hashes and ignores unlabelled rows. With
    no training rows, every URL scores 0.5 and is allowed at the default threshold.
    """
    examples_df = labelled_df.selectExpr("url", "double(blocked) AS label").filter(
        "label IS NOT NULL"
    )
    sample_df = (
        examples_df.distinct().orderBy(F.xxhash64("url", "label")).limit(max_urls)
    )
    train_df = materialize(
        _with_host_and_path(sample_df).select(
            "label", *named_exprs(features=_hash_ngram_features(features))
        )
    )
    num_rows = train_df.count()
    weights = {"all": np.zeros(features)}

    def compute_gradient() -> dict[str, np.ndarray]:
        error_expr = f"({_predict_probability(weights['all'].tolist())} - label) / sqrt(size(features))"
        errors_df = train_df.selectExpr("features", eval_once(error=error_expr))
        gradients_df = (
            errors_df.select(F.explode("features"), "error").groupBy("col").sum("error")
        )
        gradient = _REGULARISATION_STRENGTH * weights["all"]
        for feature_index, gradient_sum in gradients_df.collect():
            gradient[feature_index] += gradient_sum / num_rows
        return {"all": gradient}

    minimise_with_adam(weights, compute_gradient, steps if num_rows else 0, rate=0.15)
    return weights["all"].round(6).tolist()


def classify_urls(
    pages_df: DataFrame,
    weights: Sequence[float],
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` columns based on ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased, and
    the path continues up to ``?`` or ``#``. The longest matching rule applies, and block rules win
    ties. If none match, ``rule`` is null and the URL is blocked if its score exceeds ``threshold``.

    A URL that is null or has no ``://`` is scored with an empty host and path. Rows are classified
    independently, without deduplication or a shuffle.
    """
    when_clauses = [
        f"WHEN endswith('.' || host, {quote('.' + rule.host.lower())})"
        f" AND startswith(path, {quote(rule.path)})"
        f" THEN array({quote(rule.host + rule.path)}, {quote(rule.verdict)})"
        for rule in sorted(
            rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block")
        )
    ]
    matched_rule_expr = (
        f"CASE {' '.join(when_clauses)} END"
        if when_clauses
        else "CAST(NULL AS ARRAY<STRING>)"
    )
    scored_df = (
        _with_host_and_path(stash_columns(pages_df, "url"))
        .selectExpr("*", eval_once(features=_hash_ngram_features(len(weights))))
        .selectExpr(
            "*",
            eval_once(fitting=matched_rule_expr, score=_predict_probability(weights)),
        )
    )
    model_verdict = F.when(F.col("score") > threshold, "block").otherwise("allow")
    return restore_columns(
        scored_df,
        *("host", "path", "score"),
        rule=F.col("fitting")[0],
        verdict=F.coalesce(F.col("fitting")[1], model_verdict),
    )


def _with_host_and_path(df: DataFrame) -> DataFrame:
    host, path = (
        f"coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', {group}), '')"
        for group in (1, 2)
    )
    lowercase_host = (
        f"translate({host}, '{_ASCII_UPPERCASE}', '{_ASCII_UPPERCASE.lower()}')"
    )
    return df.selectExpr("*", eval_once(host=lowercase_host, path=path))


def _hash_ngram_features(num_features: int) -> str:
    """Build SQL for the array of hashed n-gram feature indices, starting with 0 for the intercept."""
    hash_exprs = [
        f"transform(regexp_extract_all('.' || {column} || '.', '(?s)(?=(.{{{ngram_size}}})).'),"
        f" gram -> 1 + pmod(hash('{column}', gram), {num_features - 1}))"
        for column in ("host", "path")
        for ngram_size in NGRAM_SIZES
    ]
    return f"concat(array(0), {', '.join(hash_exprs)})"


def _predict_probability(weights: Sequence[float]) -> str:
    """Build SQL that scores the ``features`` column. Spark constant-folds the weights array."""
    weights_expr = f"from_json('{json.dumps([round(w, 6) or 0 for w in weights])}', 'array<double>')"
    margin_expr = (
        f"aggregate(features, 0D, (total, feature) -> total + {weights_expr}[feature])"
    )
    return f"1 / (1 + exp(-{margin_expr} / sqrt(size(features))))"

"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Callable, Iterable

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r",
    "one",
    "É\u00a0é \U0001f600 x\x00y",
    "\n\nA\n\n",
    "x" * 5000,
]

# Names that collide with operators' output or intermediate columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "doc size rank level place line lines piece slot bits suspect set_id text_hash row_hash spans "
    "kept n_words hit_words item_ids copies weight target start score quality a.b `c` Removed"
).split()


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a three-partition DataFrame of documents with sequential ids starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, "doc_id BIGINT, text STRING", list(rows)).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}é" for _ in range(num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.toArrow().to_pylist()}


def assert_gradient(
    weights: dict, gradients: dict, loss_fn: Callable[[], float]
) -> None:
    """Check each gradient against a central difference of ``loss_fn`` in a random direction."""
    assert gradients.keys() == weights.keys()
    for name, values in weights.items():
        step = 1e-6 * np.random.default_rng(0).normal(size=values.shape)
        values += step
        loss_plus = loss_fn()
        values -= 2 * step
        loss_minus = loss_fn()
        values += step
        predicted_change = (gradients[name] * step).sum()
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            predicted_change, rel=1e-4, abs=1e-15
        )

"""Tests for the corpus jobs and pipeline, using the sample tables and synthetic documents."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rxgradient.llm import queries
from tests.llm import corpus
from tests.support import (
    assert_table_equal,
    get_test_data_dir,
    run_named_query,
    to_sorted_tuples,
)


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_near_duplicate_classes_match_reference_query(spark, tables):
    data_dir = get_test_data_dir(tables)
    expected = run_named_query(data_dir, "near_duplicate_classes")
    assert_table_equal(queries.near_duplicate_classes(spark, data_dir), expected)


def test_quality_scores_are_accurate_without_label_leakage(spark, tmp_path):
    data_dir = get_test_data_dir("sf0.01")
    scores = queries.quality_scores(spark, data_dir)
    joined_df = scores.join(queries.read_table(spark, data_dir, "labels"), "doc_id")
    assert (
        joined_df.filter("held_out")
        .selectExpr("avg(int(predicted = quality))")
        .first()[0]
        > 0.95
    )

    flipped_labels = joined_df.selectExpr(
        "doc_id", "IF(held_out, 1 - quality, quality) AS quality"
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert_table_equal(
        queries.quality_scores(spark, f"{tmp_path},{data_dir}"), scores.toArrow()
    )


@pytest.fixture
def planted(tmp_path):
    item = corpus.generate_text(50, 20)
    texts = [corpus.generate_text(i, 100) for i in range(10)]
    texts += [
        texts[0],
        f"{texts[1]} too",
        f"{corpus.generate_text(20, 80)} {item}",
        "ha " * 99,
        "",
        None,
    ]
    columns = {"doc_id": range(16), "text": texts, "source": ["a", None] * 8}
    docs = pa.table(
        columns | {name: ["mine"] * 16 for name in ("size", "doc", "kept", "spans")}
    )
    pq.write_table(pa.concat_tables([docs, docs[:1]]), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [item]}), tmp_path / "benchmark.parquet"
    )
    return docs


def test_pipeline_applies_every_stage(spark, store, tmp_path, planted):
    result = corpus_pipeline.run(spark, str(tmp_path), store.root)
    stages = [store.read(name) for name, _ in corpus_pipeline.STAGES]
    ids = [
        [doc_id for (doc_id,) in to_sorted_tuples(stage.select("doc_id"))]
        for stage in stages
    ]
    assert all(stage.columns == planted.column_names for stage in stages[:-1])
    assert ids[:3] == [[0, *range(13)], [*range(10), 12], [*range(10)]]
    assert ids[3] == ids[4] == sorted([*range(10), *range(0, 10, 2)])
    assert to_sorted_tuples(
        corpus_pipeline.run(spark, str(tmp_path), store.root)
    ) == to_sorted_tuples(result)


def test_pipeline_handles_empty_corpus(spark, tmp_path, planted):
    pq.write_table(planted[:0], tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

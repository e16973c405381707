import numpy as np
import pytest

from rxgradient.llm.frames import BATCH_BYTES, BATCH_BYTES_CONFIG_KEY, annotate

TEXT_BYTES = 100_000


@pytest.mark.parametrize("own_limit", [None, 1_000_000, 3 * BATCH_BYTES])
def test_udf_batches_respect_byte_limit(spark, own_limit):
    session = spark.newSession()
    if own_limit:
        session.conf.set(BATCH_BYTES_CONFIG_KEY, own_limit)
    docs = session.range(0, 200, 1, 1).selectExpr(
        f"rpad(id, {TEXT_BYTES}, 'x') AS text"
    )

    def get_batch_size(texts):
        return (np.full(len(texts), len(texts)),)

    batch_sizes = (
        annotate(docs, "rows BIGINT", get_batch_size, slice_bytes=1 << 30)
        .select("rows")
        .collect()
    )
    assert len(batch_sizes) == 200
    assert (
        max(row.rows for row in batch_sizes) == (own_limit or BATCH_BYTES) // TEXT_BYTES
    )


def test_text_larger_than_batch_limit_is_not_split(spark):
    size = 2 * BATCH_BYTES
    docs = (
        spark.newSession()
        .range(0, 2, 1, 1)
        .selectExpr(f"rpad(id, {size}, 'x') AS text")
    )
    sizes_df = annotate(
        docs, "size BIGINT", lambda texts: (list(map(len, texts.to_pylist())),)
    )
    assert [row.size for row in sizes_df.select("size").collect()] == [size, size]

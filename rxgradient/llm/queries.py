"""Jobs that run each corpus operator on a directory of tables with production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxgradient.functions.sql import named_exprs
from rxgradient.llm import (
    chat_layouts,
    chat_template,
    decontamination,
    jaccard,
    line_dedup,
    mixing,
    personal_data,
    quality_model,
    repetition,
    token_files,
)
from rxgradient.llm.encoding import Vocabulary
from rxgradient.llm.frames import with_struct_fields
from rxgradient.reporting import log
from rxgradient.runtime import materialize_table, new_scratch_path
from rxgradient.sources.inputs import find_input

# Weights cycled over the sources in name order, and the mix size as a multiple of the corpus size.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5

# Hold out 20% of documents from training. Scores at or above the threshold count as high quality.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"
QUALITY_SCORE_THRESHOLD = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet with all of its columns."""
    return spark.read.parquet(find_input(spark, folder, name))


def word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Return the end-of-word BPE vocabulary in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary(
        os.path.join(vocab_dir, "word_bpe_49k.json"), end_id=2, by_word=True
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: matched word count, spans and benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
        "array_join(transform(spans, s -> concat(s.start, ':', s.end)), ',') AS spans",
    )


def packed_tokens(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to token files, then read back each document's location and checksum."""
    return write_and_list_tokens(
        read_table(spark, data_dir, "documents"), folder, tokenizer_dir
    )


def write_and_list_tokens(
    docs: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Like :func:`packed_tokens`, for any documents. ``folder`` defaults to a new shared scratch path."""
    folder = folder or new_scratch_path(docs.sparkSession, "tokens")
    token_files.write_token_files(docs, folder, word_vocabulary(tokenizer_dir))
    log.info("Token files are in %s", folder)
    return token_files.read_token_files(docs.sparkSession, folder, checksums=True)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's source target and the number of words it contributes to the mix."""
    docs = read_table(spark, data_dir, "documents")
    plan_df = mixing.plan_mix(
        docs, mixing.cycle_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET
    )
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "inclusion",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length, symbol and repetition metrics, and whether it passes the rules."""
    return repetition.evaluate_quality_rules(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_covered_words",
        "longest_repeat",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard.find_jaccard_clusters(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text, dropping lines within edit distance 1 of an earlier line."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_duplicate_lines(docs).selectExpr(
        "doc_id",
        "bigint(n_lines) AS n_lines",
        "bigint(size(removed_lines)) AS n_removed",
        "array_join(removed_lines, ',') AS removed_lines",
        "text",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labels outside the holdout set, and score every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(
        f"quality IS NOT NULL AND NOT {HOLDOUT_CONDITION}"
    )
    # Sample the labels first so they are small enough to broadcast, which avoids shuffling the text.
    sampled_labels = (
        labels.selectExpr("doc_id", "quality AS label")
        .join(docs, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "label")
        .limit(quality_model.MAX_TRAINING_DOCUMENTS)
    )
    labelled_df = materialize_table(docs.join(F.broadcast(sampled_labels), "doc_id"))
    model = quality_model.train_quality_model(labelled_df)
    return quality_model.score_quality(docs, model).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {QUALITY_SCORE_THRESHOLD}D) AS predicted",
        "size(attention) AS n_passages",
    )


def compute_chat_digests(records: DataFrame) -> DataFrame:
    """Format chat records, parse the output back, and compute digests per conversation.

    ``records`` must have ``record``, plus ``conv_id``, ``part`` and ``whole`` as produced by
    ``group_turns``. A digest cannot be computed from partial results, so the parts of a long
    conversation are concatenated in this final step.
    """
    formatted_df = chat_template.format_chats(chat_layouts.normalise_turns(records))
    parsed_struct = F.struct(
        chat_template.parse_turns().alias("turns"),
        chat_template.extract_loss_text().alias("trained"),
    )
    parts_df = with_struct_fields(
        formatted_df, parsed_struct, ["turns", "trained"]
    ).selectExpr(
        "*",
        "bigint(array_size(turns)) AS n_turns",
        "bigint(length(formatted)) AS formatted_chars",
        r"array_join(transform(turns, t -> t.role || '\n' || t.text || '\n'), '') AS listing",
    )
    ordered_concat_sql = (
        "array_join(sort_array(collect_list(struct(part, {0}))).{0}, '')"
    )
    aggregations = {name: f"sum({name})" for name in ("n_turns", "formatted_chars")}
    aggregations |= {
        name: ordered_concat_sql.format(name) for name in ("listing", "trained")
    }
    merged_df = (
        parts_df.filter("NOT whole")
        .groupBy("conv_id")
        .agg(*named_exprs(**aggregations))
    )
    return merged_df.union(
        parts_df.filter("whole").select(*merged_df.columns)
    ).selectExpr(
        "conv_id",
        "n_turns",
        "sha2(listing, 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "formatted_chars",
    )


def compute_personal_data_digests(docs: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Return each document's regex match counts by kind, a digest of those matches, and all spans.

    The spans include the predictions of a tagger trained on ``labelled_df``.
    """
    spans_df = personal_data.find_personal_data(
        docs, personal_data.train_tagger(labelled_df)
    )
    serialize_spans_sql = (
        "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    )
    count_exprs = [
        f"bigint(size(filter(matched, s -> s.kind = '{kind}'))) AS n_{kind}"
        for kind in personal_data.PATTERNS
    ]
    return spans_df.withColumn(
        "matched", F.expr("filter(spans, s -> NOT s.learned)")
    ).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({serialize_spans_sql.format('matched')}, 256) AS base_sha256",
        f"{serialize_spans_sql.format('spans')} AS spans",
    )

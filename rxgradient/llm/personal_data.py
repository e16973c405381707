"""Detect and redact personal data (PII) using validated regexes and a character-level tagger."""

import re
from collections.abc import Sequence
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxgradient.llm.arrays import sizes_to_offsets, run_start_mask, spread
from rxgradient.llm.frames import annotate
from rxgradient.llm.tagger import Tagger, encode_chars
from rxgradient.llm.training import bounded_sample

MAX_TRAINING_TEXTS = 20_000
MAX_TRAINING_BYTES = 16 << 20

# Each window predicts tags for its core characters and reads a margin of context on either side.
WINDOW_CORE_CHARS = 448
WINDOW_MARGIN_CHARS = 32

_WINDOWS_PER_BATCH = 512
_SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT, learned: BOOLEAN>>"

Span = tuple[str, int, int]


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ipv4_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Maps each kind to (prefilter characters, regex, validator). Every valid match contains at least
# one prefilter character. The first two regexes also consume runs that cannot form a valid match,
# which keeps the search linear.
PATTERNS = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda text: "@" in text,
    ),
    "ip": ("0123456789", re.compile(r"[0-9]+(?:(?:\.[0-9]+){3})?"), _is_ipv4_address),
    "card": ("0123456789", re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card_number),
    "phone": (
        "+",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
}


def train_tagger(
    labelled_df: DataFrame,
    steps: int = 500,
    embedding_dim: int = 6,
    hidden_dim: int = 12,
    max_texts: int = MAX_TRAINING_TEXTS,
    max_bytes: int = MAX_TRAINING_BYTES,
    seed: int = 0,
) -> Tagger:
    """Train a tagger on ``text`` and ``spans`` (``kind``, ``start``, ``end`` in code points).

    Training uses a sample of complete texts, limited by ``max_texts`` and ``max_bytes``. Null texts
    and spans with a null field are ignored. A tagger trained without any spans predicts none.
    """
    valid_df = labelled_df.select("text", "spans").filter("text IS NOT NULL")
    rows = sorted(
        bounded_sample(valid_df, max_texts, max_bytes, seed).collect(),
        key=itemgetter(0),
    )
    spans = [
        (
            span.kind,
            offset + max(span.start, 0),
            offset + min(max(span.end, 0), len(row.text)),
        )
        for row, offset in zip(
            rows, sizes_to_offsets([len(row.text) + 1 for row in rows])
        )
        for span in row.spans or ()
        if span and None not in tuple(span)
    ]
    tagger = Tagger.untrained(
        sorted({span[0] for span in spans}), embedding_dim, hidden_dim, seed
    )
    char_ids = encode_chars("".join(f"{row.text}\n" for row in rows))
    tags = np.zeros(len(char_ids), np.uint8)
    for kind, start, end in spans:
        tags[start:end] = tagger.kinds.index(kind) + 1
    tagger.fit(char_ids, tags, steps, seed)
    return tagger


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``spans``, each with ``kind``, ``start`` and ``end`` in code points, and a ``learned`` flag.

    Every leftmost match of :data:`PATTERNS` that passes validation becomes a span. The tagger also
    runs over the full text. Its spans are added unless they overlap a regex match of the same kind
    or are fully covered by regex matches. Spans are sorted by start, then by kind in
    :data:`PATTERNS` order, with other kinds last.

    Null or empty text has no spans. Rows are processed independently, including duplicates.
    """
    return annotate(
        docs,
        f"spans {_SPANS_TYPE}",
        partial(_detect_spans, tagger),
        slice_bytes=2 << 20,
    )


def redact(df: DataFrame) -> DataFrame:
    """Replace ``spans`` in ``text`` with placeholders such as ``[EMAIL]``, merging overlapping spans."""
    redacted_sql = """aggregate(
        spans,
        named_struct('done', 0, 'kept', ''),
        (so_far, s) -> named_struct(
            'done', greatest(so_far.done, s.end),
            'kept', so_far.kept || IF(s.start < so_far.done, '',
                substr(text, so_far.done + 1, s.start - so_far.done)
                || '[' || upper(s.kind) || ']')),
        so_far -> so_far.kept || substr(text, so_far.done + 1))"""
    return df.withColumn("text", F.expr(redacted_sql))


def find_pattern_spans(text: str) -> list[Span]:
    """Return the matches of :data:`PATTERNS` that pass validation, grouped by kind."""
    return [
        (kind, *match.span())
        for kind, (prefilter_chars, pattern, is_valid) in PATTERNS.items()
        if any(char in text for char in prefilter_chars)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def predict_spans(
    tagger: Tagger,
    texts: Sequence[str],
    core: int = WINDOW_CORE_CHARS,
    margin: int = WINDOW_MARGIN_CHARS,
) -> list[list[Span]]:
    """Return the spans predicted by the tagger for each text.

    Overlapping windows are scored in batches, and most are skipped because they provably decode to
    no tags. Scores of adjacent remaining windows are concatenated and decoded as one sequence, so a
    span that crosses a window boundary is neither split nor duplicated.
    """
    spans_by_text: list[list[Span]] = [[] for _ in texts]
    lengths = np.array([len(text) for text in texts])
    window_counts = -(-lengths // core)
    padding = "\n" * margin
    padded = "".join(
        padding + text.ljust(n * core, "\n")
        for text, n in zip(texts, window_counts.tolist())
    )
    text_ids, window_positions = spread(window_counts)
    if not len(text_ids):
        return spans_by_text
    window_starts = (
        sizes_to_offsets(margin + window_counts * core)[text_ids]
        + window_positions * core
    )
    windows = sliding_window_view(encode_chars(padded + padding), core + 2 * margin)

    candidates, candidate_scores = [], []
    for batch in np.array_split(
        np.arange(len(text_ids)), -(-len(text_ids) // _WINDOWS_PER_BATCH)
    ):
        scores = tagger.scores(np.ascontiguousarray(windows[window_starts[batch]].T))
        is_candidate = tagger.may_tag(scores)
        candidates.append(batch[is_candidate])
        candidate_scores.append(
            scores[margin : margin + core, :, is_candidate].transpose(2, 0, 1)
        )
    candidates = np.concatenate(candidates)
    scores = np.concatenate(candidate_scores)

    run_starts = np.flatnonzero(
        run_start_mask(text_ids[candidates], candidates - np.arange(len(candidates)))
    )
    run_lengths = np.diff(run_starts, append=len(candidates))
    for run_length in np.unique(run_lengths):
        runs = run_starts[run_lengths == run_length]
        run_scores = scores[runs[:, None] + np.arange(run_length)].reshape(
            len(runs), run_length * core, -1
        )
        for window, tags in zip(
            candidates[runs], tagger.decode(run_scores.transpose(1, 2, 0)).T
        ):
            offset = int(window_positions[window]) * core
            tags = tags[: lengths[text_ids[window]] - offset]
            boundaries = np.append(
                np.flatnonzero(run_start_mask(tags)), len(tags)
            ).tolist()
            spans_by_text[text_ids[window]] += [
                (tagger.kinds[tags[start] - 1], offset + start, offset + end)
                for start, end in zip(boundaries, boundaries[1:])
                if tags[start]
            ]
    return spans_by_text


def _detect_spans(tagger: Tagger, texts: pa.Array) -> Sequence[pa.Array]:
    texts = texts.fill_null("").to_pylist()
    kind_to_index = {
        kind: index
        for index, kind in enumerate(dict.fromkeys([*PATTERNS, *tagger.kinds]))
    }
    results = []
    for text, predicted_spans in zip(texts, predict_spans(tagger, texts)):
        spans = [(*span, False) for span in find_pattern_spans(text)]
        if predicted_spans:
            pattern_mask = np.zeros((len(kind_to_index), len(text)), bool)
            for kind, start, end, _ in spans:
                pattern_mask[kind_to_index[kind], start:end] = True
            for kind, start, end in predicted_spans:
                overlap = pattern_mask[:, start:end]
                if not (
                    overlap[kind_to_index[kind]].any() or overlap.any(axis=0).all()
                ):
                    spans.append((kind, start, end, True))
        results.append(
            sorted(spans, key=lambda span: (span[1], kind_to_index[span[0]]))
        )
    fields = {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "learned": pa.bool_(),
    }
    return (pa.array(results, pa.list_(pa.struct(fields))),)

import random

import pytest

from rxgradient.llm.line_dedup import drop_duplicate_lines
from tests.llm import corpus
from tests.support import to_sorted_tuples


def edit_distance(left, right):
    row = range(len(right) + 1)
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def brute_force_line_dedup(texts, max_edits):
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        lines, removed = text.split("\n"), []
        for line_no, line in enumerate(lines):
            if line.strip():
                candidates = (
                    other for other in seen if abs(len(other) - len(line)) <= max_edits
                )
                if any(edit_distance(line, other) <= max_edits for other in candidates):
                    removed.append(line_no)
                seen.add(line)
        kept_lines = [
            line for line_no, line in enumerate(lines) if line_no not in removed
        ]
        results.append((doc_id, "\n".join(kept_lines), len(lines), removed))
    return results


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_removals_match_brute_force(spark, edits):
    rng = random.Random(edits)
    alphabet = "aab é\U0001f600"
    lines = ["".join(rng.choices(alphabet, k=size)) for size in [*range(20)] * 3]
    for _ in range(300):
        line = list(rng.choice(lines))
        for _ in range(rng.randint(0, 4)):
            pos = rng.randint(0, len(line))
            line[pos : pos + rng.randint(0, 1)] = rng.choices(
                alphabet, k=rng.randint(0, 1)
            )
        lines.append("".join(line))
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    result = drop_duplicate_lines(corpus.make_documents(spark, texts), edits)
    assert to_sorted_tuples(result) == brute_force_line_dedup(texts, edits)


def test_long_lines_are_compared_without_truncation(spark):
    line = corpus.generate_text(1, 20_000)
    texts = [line, f"{line[:-5]}?{line[-4:]}", f"??{line}", "-" * 30_000, "-" * 30_001]
    result = drop_duplicate_lines(corpus.make_documents(spark, texts)).select(
        "doc_id", "removed_lines"
    )
    assert to_sorted_tuples(result) == [(0, []), (1, [0]), (2, []), (3, []), (4, [0])]


def test_handles_edge_case_rows_short_lines_and_conflicting_columns(spark):
    page = "shared line\n\n}\n\n}\nshared line"
    rows = [(None, "shared lines\nmine"), (5, page), (5, page), (6, None), (7, "")]
    docs = corpus.with_conflicting_columns(corpus.make_documents_with_ids(spark, rows))
    result = drop_duplicate_lines(docs, min_chars=2)
    assert set(result.columns) == {*docs.columns, "n_lines", "removed_lines"}
    assert to_sorted_tuples(
        result.select("doc_id", "text", "n_lines", "removed_lines", "line")
    ) == [
        *[(5, "shared line\n\n}\n\n}", 6, [5], "mine")] * 2,
        (6, None, 0, [], "mine"),
        (7, "", 1, [], "mine"),
        (None, "mine", 2, [0], "mine"),
    ]
    assert drop_duplicate_lines(docs.limit(0)).isEmpty()

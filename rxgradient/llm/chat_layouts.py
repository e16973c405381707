"""Normalisation of chat records with different layouts into canonical turns, in pure Spark SQL.

A record's fingerprint is a hash of its nested field paths. The fingerprint selects a layout, which
declares the fields that hold the roles and texts. Paths are written as ``messages[].content``.
"""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxgradient.functions.sql import quote_identifier, named_exprs, eval_once, quote
from rxgradient.llm.frames import restore_columns, stash_columns
from rxgradient.operators.joins import join_null_safe
from rxgradient.runtime import materialize_table

TURNS_TYPE = "ARRAY<STRUCT<role: STRING, text: STRING>>"
TURNS_PER_PART = 256


@dataclass(frozen=True)
class Turn:
    """A single ``role`` turn that joins ``fields`` with blank lines. Omitted if all are missing."""

    role: str
    fields: Sequence[str]

    def paths(self) -> list[str]:
        return list(self.fields)

    def sql(self, record: str) -> str:
        text_exprs = ", ".join(_extract_text(record, path) for path in self.fields)
        joined_text = rf"array_join(array_remove(array({text_exprs}), ''), '\n\n')"
        turn = f"named_struct('role', {quote(self.role)}, 'text', {joined_text})"
        return f"IF(coalesce({text_exprs}) IS NULL, array(), array({turn}))"


@dataclass(frozen=True)
class TurnList:
    """One turn per element of the array at ``path``, using the first non-null field in ``texts``."""

    path: str
    role: str
    texts: Sequence[str]
    role_names: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        return [f"{self.path}[].{name}" for name in (self.role, *self.texts)]

    def sql(self, record: str) -> str:
        role = _extract_text("message", self.role)
        if self.role_names:
            cases = (
                f"WHEN {quote(old)} THEN {quote(new)}"
                for old, new in self.role_names.items()
            )
            role = f"CASE {role} {' '.join(cases)} ELSE {role} END"
        text_exprs = ", ".join(_extract_text("message", path) for path in self.texts)
        turn = f"named_struct('role', coalesce({role}, ''), 'text', coalesce({text_exprs}, ''))"
        return f"coalesce(transform({_extract_array(record, self.path)}, message -> {turn}), array())"


Layout = Sequence[Turn | TurnList]

_SYSTEM_TURN = Turn("system", ["system"])

# Common layouts of public instruction and chat datasets.
LAYOUTS: Mapping[str, Layout] = {
    "messages": [
        _SYSTEM_TURN,
        TurnList("messages", "role", ["content[].text", "content"]),
    ],
    "speakers": [
        _SYSTEM_TURN,
        TurnList(
            "conversations", "from", ["value"], {"human": "user", "gpt": "assistant"}
        ),
    ],
    "instruction": [
        _SYSTEM_TURN,
        Turn("user", ["instruction", "input"]),
        Turn("assistant", ["output"]),
    ],
    "prompt": [
        _SYSTEM_TURN,
        Turn("user", ["prompt"]),
        Turn("assistant", ["completion", "response"]),
    ],
    "question": [
        Turn("user", ["context", "question"]),
        Turn("assistant", ["answer.text"]),
    ],
}


def normalise_turns(
    records: DataFrame, column: str = "record", layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` to records stored as JSON strings or structs.

    The fingerprint covers only non-null fields referenced by some layout, so field order and
    unrelated metadata do not affect it. The first layout containing all those fields is selected.
    A null role or text in a list becomes ''. A record is kept with null ``layout`` and ``turns``
    if it is null, is invalid JSON, exceeds the size limits of Spark's parser, has no known field
    or mixes layouts. Rows are converted independently and duplicates are preserved.
    """
    paths_by_layout = {
        name: sorted({f".{path}" for spec in layout for path in spec.paths()})
        for name, layout in layouts.items()
    }
    layout_by_fingerprint: dict[str, str] = {}
    for name, layout_paths in paths_by_layout.items():
        for size in range(1, len(layout_paths) + 1):
            for subset in combinations(layout_paths, size):
                layout_by_fingerprint.setdefault(
                    hashlib.sha256(" ".join(subset).encode()).hexdigest()[:16], name
                )

    known_paths = sorted(set().union(*paths_by_layout.values()))
    max_depth = max(path.count(".") + path.count("[]") for path in known_paths)
    matched_paths = f"array_intersect({_leaf_paths('tree', max_depth)}, array({', '.join(map(quote, known_paths))}))"
    fingerprint = f"left(sha2(concat_ws(' ', sort_array({matched_paths})), 256), 16)"
    layout_cases = " ".join(
        f"WHEN '{key}' THEN {quote(name)}"
        for key, name in layout_by_fingerprint.items()
    )
    turns_cases = " ".join(
        f"WHEN {quote(name)} THEN concat({', '.join(spec.sql('tree') for spec in layout)})"
        for name, layout in layouts.items()
    )
    is_string = dict(records.dtypes)[column] == "string"
    json_col = (
        F.col(quote_identifier(column))
        if is_string
        else F.to_json(quote_identifier(column))
    )
    normalised_df = (
        stash_columns(records, json=json_col)
        .selectExpr("*", eval_once(tree="try_parse_json(json)"))
        .selectExpr("*", eval_once(fingerprint=fingerprint))
        .withColumn("layout", F.expr(f"CASE fingerprint {layout_cases} END"))
        .selectExpr(
            "*", eval_once(turns=f"CAST(CASE layout {turns_cases} END AS {TURNS_TYPE})")
        )
    )
    return restore_columns(normalised_df, "fingerprint", "layout", "turns")


def group_turns(df: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Group ``turn``, ``role`` and ``text`` rows into ``conv_id``, ``part``, ``turns``, ``whole``.

    Each conversation is split into parts spanning ``turns_per_part`` turn numbers, so very long
    ones are distributed across tasks. Concatenating the formatted parts reproduces the formatted
    conversation exactly. ``whole`` is true if the conversation has a single part.

    Rows are ordered by ``turn``, then role and text, and duplicates are preserved. Rows with a null
    turn form a final part. A null role or text becomes '', and a null ``conv_id`` is a valid key.
    """
    part = f"coalesce((turn - pmod(turn, {turns_per_part})) DIV {turns_per_part}, {2**63 - 1})"
    df = df.selectExpr("conv_id", "turn", "role", "text", f"{part} AS part")
    whole_flags_df = df.groupBy("conv_id").agg(
        *named_exprs(whole="min(part) = max(part)")
    )

    turn = "struct(turn, coalesce(role, '') AS role, coalesce(text, '') AS text)"
    sorted_turns = (
        f"transform(sort_array(collect_list({turn})), t -> struct(t.role, t.text))"
    )
    parts_df = df.groupBy("conv_id", "part").agg(
        *named_exprs(turns=f"CAST({sorted_turns} AS {TURNS_TYPE})")
    )
    return join_null_safe(
        parts_df, materialize_table(whole_flags_df.filter("NOT whole")), ["conv_id"]
    ).fillna(True)


def _extract_array(value: str, path: str) -> str:
    return f"try_variant_get({value}, {quote(f'$.{path}')}, 'array<variant>')"


def _extract_text(value: str, path: str) -> str:
    """Extract the string at ``path``, concatenating the values if the path traverses an array."""
    array_path, separator, element_path = path.partition("[].")
    if separator:
        parts = f"transform({_extract_array(value, array_path)}, part -> {_extract_text('part', element_path)})"
        return f"array_join({parts}, '')"
    return f"try_variant_get({value}, {quote(f'$.{path}')}, 'string')"


def _leaf_paths(variant: str, max_depth: int) -> str:
    """Return the paths of all non-null values in a variant, expanding one nesting level per step."""
    children = """coalesce(
        transform(map_entries(try_variant_get(node.value, '$', 'map<string, variant>')),
            member -> named_struct('path', node.path || '.' || member.key, 'value', member.value)),
        transform(try_variant_get(node.value, '$', 'array<variant>'),
            element -> named_struct('path', node.path || '[]', 'value', element)),
        array(node))"""
    root = f"CAST(array(struct('', {variant})) AS ARRAY<STRUCT<path: STRING, value: VARIANT>>)"
    expand_level = f"(nodes, level) -> flatten(transform(nodes, node -> {children}))"
    leaves = f"aggregate(sequence(1, {max_depth}), {root}, {expand_level})"
    return f"filter({leaves}, node -> NOT is_variant_null(node.value)).path"

"""Rendering of canonical turns as loss-masked training text, and its inverse, in pure Spark SQL.

Special tokens begin with ``<|``. In roles and texts, a backslash is inserted after every ``<`` that
precedes ``|`` or a backslash. This escaping prevents marker injection and is reversible.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxgradient.functions.sql import eval_once, quote
from rxgradient.llm.frames import restore_columns, stash_columns

_LOSS_SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT, start_byte: INT, end_byte: INT>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``start``, role, newline, text, ``end``, newline.

    The loss mask covers the texts of ``trained_roles``, plus their end markers if ``train_on_end``.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_roles: Sequence[str] = ("assistant",)
    train_on_end: bool = False

    def __post_init__(self):
        if {self.start[:2], self.end[:2]} != {"<|"} or self.end in self.start:
            raise ValueError(
                "The markers must differ, and begin with '<|' to be escaped in texts."
            )


def format_chats(
    chats_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render the ``turns`` column, adding ``formatted`` and ``loss_spans``.

    Each span is a half-open range of ``formatted``, in both code points and UTF-8 bytes. A null
    role or text is treated as '', and an empty text of a trained role has an empty span. An empty
    ``turns`` array yields an empty string with no spans, and a null one yields nulls. Rows are
    formatted independently and duplicates are preserved.
    """
    role = rf"replace({_escape('turn.role')}, '\n', '<\\n')"
    block = rf"""named_struct(
        'head', {quote(template.start)} || {role} || '\n',
        'body', {_escape("turn.text")} || {quote(template.end * template.train_on_end)},
        'tail', {quote(template.end * (not template.train_on_end))} || '\n',
        'trained', turn.role IN ({", ".join(map(quote, template.trained_roles))}))"""
    block_text = "b.head || b.body || b.tail"
    span = """named_struct(
        'start', so_far.chars + length(b.head),
        'end', so_far.chars + length(b.head) + length(b.body),
        'start_byte', so_far.bytes + octet_length(b.head),
        'end_byte', so_far.bytes + octet_length(b.head) + octet_length(b.body))"""
    spans = f"""aggregate(
        blocks,
        named_struct('chars', 0, 'bytes', 0, 'spans', CAST(array() AS {_LOSS_SPANS_TYPE})),
        (so_far, b) -> named_struct(
            'chars', so_far.chars + length({block_text}),
            'bytes', so_far.bytes + octet_length({block_text}),
            'spans', IF(b.trained, concat(so_far.spans, array({span})), so_far.spans)),
        so_far -> so_far.spans)"""
    rendered_df = (
        stash_columns(chats_df, "turns")
        .selectExpr("*", eval_once(blocks=f"transform(turns, turn -> {block})"))
        .selectExpr(
            "*",
            eval_once(
                text=f"array_join(transform(blocks, b -> {block_text}), '')",
                spans=spans,
            ),
        )
    )
    return restore_columns(
        rendered_df, formatted=F.col("text"), loss_spans=F.col("spans")
    )


def parse_turns(template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse the ``formatted`` column back into turns."""
    delimiter = quote(template.end + "\n")
    blocks = rf"array_remove(split(formatted, '\\Q' || {delimiter} || '\\E'), '')"
    escaped_role = (
        rf"substr(substring_index(block, '\n', 1), {len(template.start) + 1})"
    )
    role = _unescape(rf"replace({escaped_role}, '<\\n', '\n')")
    text = _unescape(r"substr(block, instr(block, '\n') + 1)")
    return F.expr(
        f"transform({blocks}, block -> named_struct('role', {role}, 'text', {text}))"
    )


def extract_loss_text() -> Column:
    """Unescape and concatenate the substrings of ``formatted`` covered by ``loss_spans``."""
    span_text = _unescape(
        "string(substr(bytes, s.start_byte + 1, s.end_byte - s.start_byte))"
    )
    span_texts = f"transform(array(binary(formatted)), bytes -> transform(loss_spans, s -> {span_text}))[0]"
    return F.expr(f"array_join({span_texts}, '')")


def _escape(text: str) -> str:
    return rf"replace(replace(coalesce({text}, ''), '<\\', '<\\\\'), '<|', '<\\|')"


def _unescape(text: str) -> str:
    return rf"replace({text}, '<\\', '<')"

"""Mapping from hierarchical drug codes to drug categories."""

from collections.abc import Sequence

from rxgradient.functions.sql import quote

Rules = Sequence[tuple[str, str]]

# (code prefix, category) pairs; the first match wins. Two digits denote a chapter, four a section.
CATEGORY_RULES: Rules = (
    ("0403", "antidepressants"),
    ("0402", "antipsychotics"),
    ("0401", "hypnotics_anxiolytics"),
    ("0404", "cns_stimulants"),
    ("0408", "antiepileptics"),
    ("0407", "analgesics"),
    ("02", "cardiovascular"),
    ("0601", "diabetes"),
    ("06", "endocrine"),
    ("03", "respiratory"),
    ("01", "gastro_intestinal"),
    ("10", "musculoskeletal"),
    ("05", "infections"),
    ("09", "nutrition_blood"),
    ("13", "dermatology"),
)
OTHER_CATEGORY = "other"


def drug_category(
    code: str, rules: Rules = CATEGORY_RULES, default: str = OTHER_CATEGORY
) -> str:
    """Return the category of the first rule whose prefix matches ``code``, with no normalisation."""
    when_clauses = " ".join(
        f"WHEN startswith({code}, {quote(prefix)}) THEN {quote(category)}"
        for prefix, category in rules
    )
    return f"CASE {when_clauses} ELSE {quote(default)} END" if rules else quote(default)

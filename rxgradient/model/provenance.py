"""Data provenance for the headline findings and the model."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxgradient.defaults import FOCUS_CATEGORY, POLLUTION_CATEGORY
from rxgradient.functions.sql import named_exprs, quote
from rxgradient.model.evaluation import evaluation_plan
from rxgradient.model.features import IS_COMPLETE
from rxgradient.operators.facts import filter_facts
from rxgradient.operators.inequality import (
    LEAST_DEPRIVED_QUINTILE,
    MOST_DEPRIVED_QUINTILE,
)
from rxgradient.operators.outliers import flag_outliers

_IS_FOCUS_CATEGORY = f"drug_category = {quote(FOCUS_CATEGORY)}"

# Two SQL predicates per finding, applied to fact rows with a non-null rate: whether the finding uses
# the row, and whether the air quality values it reads from that row are synthetic.
_FINDING_CONDITIONS = {
    "deprivation_correlation": (_IS_FOCUS_CATEGORY, "false"),
    "inequality_ratio": (
        f"{_IS_FOCUS_CATEGORY} AND imd_quintile IN ({MOST_DEPRIVED_QUINTILE}, {LEAST_DEPRIVED_QUINTILE})",
        "false",
    ),
    "outliers": (f"{_IS_FOCUS_CATEGORY} AND practice_name IS NOT NULL", "false"),
    "pollution_correlation": (
        f"drug_category = {quote(POLLUTION_CATEGORY)} AND exposed",
        "no2_synthetic",
    ),
    "model": (f"NOT excluded AND {IS_COMPLETE}", "no2_synthetic OR pm25_synthetic"),
}


def build_provenance(cohort_df: DataFrame) -> DataFrame:
    """Count the fact rows, practices and months used by each finding, including findings with none.

    ``synthetic_air`` indicates whether the finding used synthetic air quality data. The model's row
    also includes its evaluation method and train/test row counts.
    """
    practice_keys = ["practice_code", "drug_category"]
    outlier_flags_df = flag_outliers(filter_facts(cohort_df, FOCUS_CATEGORY)).select(
        *practice_keys, "excluded"
    )
    finding_structs = ", ".join(
        f"struct('{name}' AS finding, {is_used} AS used, ({is_synthetic}) IS TRUE AS synthetic)"
        for name, (is_used, is_synthetic) in _FINDING_CONDITIONS.items()
    )
    counts_df = (
        cohort_df.join(outlier_flags_df, practice_keys, "left")
        .withColumn(
            "exposed", F.count("mean_no2").over(Window.partitionBy(*practice_keys)) > 0
        )
        .filter("items_per_1000 IS NOT NULL")
        .selectExpr(
            "practice_code", "year", "month", f"inline(array({finding_structs}))"
        )
        .filter("used")
        .groupBy("finding")
        .agg(
            *named_exprs(
                fact_rows="count(*)",
                practices="count(DISTINCT practice_code)",
                months="count(DISTINCT year, month)",
                synthetic_air="bool_or(synthetic)",
            )
        )
    )
    findings_expr = (
        f"explode(array({', '.join(map(quote, _FINDING_CONDITIONS))})) AS finding"
    )
    all_findings_df = (
        cohort_df.sparkSession.range(1)
        .selectExpr(findings_expr)
        .join(counts_df, "finding", "left")
    )
    evaluation_exprs = evaluation_plan("IF(finding = 'model', fact_rows, NULL)")
    return (
        all_findings_df.fillna(0)
        .fillna(False)
        .select("*", *named_exprs(**evaluation_exprs))
    )

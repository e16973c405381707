"""Jobs that analyse how prescribing relates to deprivation and air pollution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rxgradient import schemas
from rxgradient.defaults import FOCUS_CATEGORY, POLLUTION_CATEGORY
from rxgradient.functions.sql import named_exprs
from rxgradient.model.provenance import build_provenance
from rxgradient.model.training import Boosting
from rxgradient.operators import (
    correlation,
    facts,
    findings,
    inequality,
    outliers,
    quality,
)
from rxgradient.operators.air import aggregate_air_by_month
from rxgradient.operators.joins import join_null_safe, union_by_name
from rxgradient.operators.prescribing import compute_registered_rates
from rxgradient.operators.ranking import with_average_ranks
from rxgradient.plans import stages
from rxgradient.plans.air import ARCHIVE_YEARS, air_quality_with_fallback
from rxgradient.plans.facts import build_and_write_facts
from rxgradient.plans.study import Study
from rxgradient.reporting import report
from rxgradient.runtime import run_concurrently, materialize
from rxgradient.sources.store import Store


def quintile_rate_profile(
    spark: SparkSession, data_dir: str, category: str = FOCUS_CATEGORY
) -> DataFrame:
    """Summarise one category's rates by deprivation quintile, including fallback practices."""
    return inequality.rate_profile(Study(spark, data_dir).rates(category))


def inequality_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rates in the most and least deprived quintiles for each drug category."""
    return inequality.inequality_ratios(Study(spark, data_dir).cohort())


def monthly_inequality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rates in the most and least deprived quintiles per month and drug category."""
    dated_df = Study(spark, data_dir).cohort().dropna(subset=["year", "month"])
    return inequality.inequality_ratios(dated_df, ["year", "month", "drug_category"])


def quintile_category_rates(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the mean rate of ranked practices per quintile and drug category."""
    return stages.write_quintile_rates(
        Store(spark, store_dir), Study(spark, data_dir).cohort()
    )


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and spread of rates per quintile and drug category."""
    return inequality.rate_quantiles(Study(spark, data_dir).cohort())


def practice_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rate and mean NO2 exposure per ranked practice and drug category."""
    return inequality.practice_means(
        facts.cohort(Study(spark, data_dir).rates_with_air())
    )


def practice_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank practices by mean rate and by deprivation within each drug category."""
    means_df = inequality.practice_means(Study(spark, data_dir).cohort())
    return with_average_ranks(
        means_df.select("practice_code", "drug_category", "mean_rate", "imd19"),
        {"rate_rank": "mean_rate", "deprivation_rank": "imd19"},
        by=["drug_category"],
    )


def deprivation_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate practice mean rates with deprivation rank for each drug category."""
    means_df = inequality.practice_means(Study(spark, data_dir).cohort())
    return correlation.deprivation_correlation(means_df)


def pollution_correlation(
    spark: SparkSession, data_dir: str, category: str = POLLUTION_CATEGORY
) -> DataFrame:
    """Correlate practice mean rates in one category with mean NO2 exposure."""
    cohort_df = facts.cohort(Study(spark, data_dir).rates_with_air(category))
    return correlation.pollution_correlation(inequality.practice_means(cohort_df))


def outlier_practices(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the practices with antidepressant rates over two standard deviations above the mean."""
    cohort_df = Study(spark, data_dir).cohort(FOCUS_CATEGORY, labels=["practice_name"])
    return stages.write_outliers(Store(spark, store_dir), cohort_df)


def practice_outlier_screen(
    spark: SparkSession, data_dir: str, category: str = FOCUS_CATEGORY
) -> DataFrame:
    """Return each ranked practice's z-score in one category and whether models exclude it."""
    return outliers.flag_outliers(Study(spark, data_dir).cohort(category)).drop(
        "drug_category"
    )


def repeated_outlier_screen(
    spark: SparkSession, data_dir: str, category: str = FOCUS_CATEGORY
) -> DataFrame:
    """Flag outliers until convergence, to find high prescribers masked by more extreme ones."""
    return outliers.flag_outliers_iteratively(Study(spark, data_dir).cohort(category))


def all_regions_analysis(
    spark: SparkSession, data_dir: str, category: str = FOCUS_CATEGORY
) -> DataFrame:
    """Compute inequality findings per regional board, assigning quintiles within each board."""
    study = Study(spark, data_dir)
    monthly_df = study.monthly(category, labels=["practice_name"])
    return findings.regional_findings(monthly_df, study.ranked_practices(["icb_code"]))


def analysis_summary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Analyse the fact table, building it if needed; write the results and return a summary."""
    store = Store(spark, store_dir)
    facts_df = _load_or_build_facts(spark, data_dir, store)
    (coverage,), headlines_df, _ = run_concurrently(
        spark,
        lambda: report("Analysed", quality.coverage_counts(facts_df)),
        lambda: findings.headline_findings(facts_df),
        lambda: stages.write_analysis_tables(store),
    )
    outlier_count_df = store.read(stages.OUTLIERS).agg(
        *named_exprs(outliers="count(*)")
    )
    return join_null_safe(headlines_df, outlier_count_df).selectExpr(
        f"{coverage.practices}L AS practices",
        f"{coverage.cohort_practices}L AS cohort_practices",
        "*",
    )


def findings_with_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Train and save a model, and return the headline findings with its metrics and top features.

    The row also records how the model was evaluated and which results use synthetic air data.
    """
    store = Store(spark, store_dir)
    facts_df = _load_or_build_facts(spark, data_dir, store)
    summary_df, provenance_df, _ = run_concurrently(
        spark,
        lambda: analysis_summary(spark, data_dir, store.root),
        lambda: store.replace(
            stages.PROVENANCE, build_provenance(facts.cohort(facts_df))
        ),
        lambda: stages.train_and_save_model(
            store, facts.filter_facts(facts_df, FOCUS_CATEGORY), settings
        ),
    )
    synthetic_flags_df = provenance_df.agg(
        *named_exprs(
            r_no2_synthetic="bool_or(synthetic_air AND finding = 'pollution_correlation')",
            model_synthetic="bool_or(synthetic_air AND finding = 'model')",
        )
    )
    return join_null_safe(
        join_null_safe(summary_df, store.read(stages.MODEL_SUMMARY)), synthetic_flags_df
    )


def findings_provenance(
    spark: SparkSession, data_dir: str, archive_years: Sequence[int] = ARCHIVE_YEARS
) -> DataFrame:
    """Return each headline finding's provenance for the 'archive' and 'current' air quality loads."""
    study = Study(spark, data_dir)
    categories = (FOCUS_CATEGORY, POLLUTION_CATEGORY)
    cohort_df, loads_df = run_concurrently(
        spark,
        lambda: materialize(study.cohort(*categories, labels=["practice_name"])),
        lambda: air_quality_with_fallback(spark, data_dir, archive_years),
    )

    def build_load_provenance(load_name: str) -> DataFrame:
        monthly_air_df = aggregate_air_by_month(
            loads_df.filter(loads_df.load_name == load_name)
        )
        provenance_df = build_provenance(facts.with_air(cohort_df, monthly_air_df))
        return provenance_df.selectExpr(f"'{load_name}' AS load_name", "*")

    return union_by_name(
        run_concurrently(
            spark,
            lambda: build_load_provenance("archive"),
            lambda: build_load_provenance("current"),
        )
    )


def list_size_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each category's findings hold when registered list sizes replace estimates."""
    study = Study(spark, data_dir)
    estimated_df = study.cohort().withColumnRenamed("items_per_1000", "estimated")
    paired_df = compute_registered_rates(
        estimated_df, study.table("registered_patients")
    )
    paired_df = paired_df.withColumnRenamed("items_per_1000", "registered")
    return findings.list_size_sensitivity(
        paired_df.dropna(subset=["count_id", "estimated", "registered"])
    )


def _load_or_build_facts(spark: SparkSession, data_dir: str, store: Store) -> DataFrame:
    """Read the fact table, building it first if it is missing or the proxy version (no ``imd19``)."""
    if store.exists(stages.FACTS) and "imd19" in store.read(stages.FACTS).columns:
        return store.read(stages.FACTS, schemas.FACTS)
    return build_and_write_facts(Study(spark, data_dir), store)

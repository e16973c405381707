"""Jobs that derive drug categories, practices, monthly totals and rates from prescribing data."""

from pyspark.sql import DataFrame, SparkSession

from rxgradient.operators import prescribing
from rxgradient.plans import stages
from rxgradient.plans.study import Study
from rxgradient.sources.store import Store


def classify_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category and prescribing volume of each drug code in the data."""
    return prescribing.aggregate_drug_volumes(Study(spark, data_dir).rows)


def enrich_prescribing(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Add year, month and drug category to every prescribing row and write the result."""
    enriched = prescribing.enrich(Study(spark, data_dir).rows)
    return Store(spark, store_dir).replace(stages.CLASSIFIED, enriched)


def practice_dimension(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the practice register from prescribing rows, write it and export it as CSV."""
    return stages.write_practices(Store(spark, store_dir), Study(spark, data_dir).rows)


def monthly_prescribing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate items, costs and distinct substances by month, practice and drug category."""
    return prescribing.aggregate_monthly_prescribing(Study(spark, data_dir).rows)


def estimate_list_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each practice's patient count from its total prescribing volume."""
    return prescribing.estimate_list_sizes(Study(spark, data_dir).rows)


def monthly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals with items per 1,000 estimated patients."""
    return prescribing.compute_prescribing_rates(Study(spark, data_dir).rows)


def rates_over_observed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly rates normalised by month count, so they do not fall as months are added."""
    prescribing_df = Study(spark, data_dir).rows
    month_count = prescribing.count_distinct_months(prescribing_df)
    return prescribing.compute_prescribing_rates(
        prescribing_df, month_count
    ).selectExpr(
        *prescribing.MONTHLY_KEY,
        "items",
        "est_list_size",
        "items_per_1000",
        f"{month_count} AS months",
    )


def rates_per_registered_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly items per 1,000 registered patients using the list size as of each month."""
    study = Study(spark, data_dir)
    return prescribing.compute_registered_rates(
        study.monthly(), study.table("registered_patients")
    )

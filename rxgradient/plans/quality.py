"""Data quality jobs that report loaded tables, coverage and unmatched lookup keys."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rxgradient.functions.sql import named_exprs
from rxgradient.operators import quality
from rxgradient.operators.facts import with_practice
from rxgradient.operators.joins import join_null_safe, union_by_name
from rxgradient.plans.study import Study
from rxgradient.runtime import run_concurrently, materialize_lookup
from rxgradient.sources.inputs import find_input
from rxgradient.sources.store import Store

FLAT_INPUTS = (
    "prescribing",
    "postcode_directory",
    "area_crosswalk",
    "deprivation",
    "air_fallback",
)


def table_inventory(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Copy the flat inputs to the store under the same names, then list all stored tables."""
    store = Store(spark, store_dir)

    def copy_input(name: str) -> DataFrame:
        return store.replace(
            name, spark.read.parquet(find_input(spark, data_dir, name))
        )

    run_concurrently(spark, *(partial(copy_input, name) for name in FLAT_INPUTS))
    return quality.table_inventory({name: store.read(name) for name in store.names()})


def match_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched rows at each join from 2011 areas and postcodes through to the facts."""
    study = Study(spark, data_dir)
    practices = materialize_lookup(study.ranked_practices())
    return union_by_name(
        [
            quality.count_lookup_matches("crosswalk", study.crosswalked(), "lsoa21cd"),
            quality.count_lookup_matches("postcode", practices, "lsoa21cd"),
            quality.count_lookup_matches("rank", practices, "imd19"),
            quality.count_lookup_matches(
                "facts", with_practice(study.monthly(), practices), "lsoa21cd"
            ),
        ]
    )


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 2011 areas and practice postcodes with no lookup match so they can be fixed."""
    study = Study(spark, data_dir)
    practices = study.located_practices()
    return union_by_name(
        [
            quality.unmatched_keys("area", study.crosswalked(), "lsoa11cd", "lad19cd"),
            quality.unmatched_keys(
                "postcode", practices, "postcode", "organisation_code"
            ),
        ]
    )


def coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, practices, areas and months covered by the facts and the analysis cohort."""
    study = Study(spark, data_dir)
    coverage = quality.coverage_counts(
        with_practice(study.monthly(), study.ranked_practices())
    )
    counts = join_null_safe(
        coverage, study.rows.agg(*named_exprs(prescribing_rows="count(*)"))
    )
    return counts.select("prescribing_rows", *coverage.columns)


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of practices, substances and products per board and month."""
    return quality.estimate_coverage(Study(spark, data_dir).rows)

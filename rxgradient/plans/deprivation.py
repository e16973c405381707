"""Jobs that assign deprivation ranks and quintiles to practices, areas and authorities."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rxgradient.functions.sql import named_exprs
from rxgradient.operators import deprivation, lookup_updates
from rxgradient.plans import stages
from rxgradient.plans.study import Study
from rxgradient.reporting import report
from rxgradient.runtime import run_concurrently
from rxgradient.sources import service_pages
from rxgradient.sources.store import Store


def practice_deprivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each practice's area, rank and quintile, using the middle quintile if unranked."""
    return Study(spark, data_dir).practice_deprivation()


def approx_practice_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign practice quintiles from approximate percentiles, for fast results on large inputs."""
    practice_ranks = (
        Study(spark, data_dir).ranked_practices().select("organisation_code", "imd19")
    )
    return deprivation.with_approximate_quintile(practice_ranks)


def quintile_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count practices per quintile, showing how much the fallback inflates the middle quintile."""
    return deprivation.quintile_distribution(Study(spark, data_dir).practices)


def area_quintiles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the areas with their 2021 names and equal-count quintiles, least deprived first."""
    study = Study(spark, data_dir)
    area_names = service_pages.parse_area_names(study.downloads("boundary_pages"))
    return stages.write_area_summary(
        Store(spark, store_dir), study.crosswalked(), area_names
    )


def authority_deprivation_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each authority's median rank and most deprived area."""
    return deprivation.deprivation_context(
        Study(spark, data_dir).crosswalked(), ["lad19cd"]
    )


def overall_deprivation_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall median rank and quintile and most deprived area for the proxy facts."""
    areas = deprivation.with_area_quintile(Study(spark, data_dir).crosswalked())
    return deprivation.overall_context(areas)


def rank_coverage_by_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unranked practices by authority, to prioritise which ranks to fetch next."""
    study = Study(spark, data_dir)
    authority_lookup = service_pages.parse_layer_features(
        study.downloads("lookup_pages"), "authority"
    )
    return deprivation.coverage_by_authority(study.ranked_practices(), authority_lookup)


def extend_deprivation_coverage(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge fetched ranks and crosswalk pairs into the store and return each practice's change."""
    study = Study(spark, data_dir)
    store = Store(spark, store_dir)
    pages = study.downloads("lookup_pages")

    def merge_lookup(
        name: str, layer: str, merge_fn: Callable[..., DataFrame]
    ) -> DataFrame:
        updates = service_pages.parse_layer_features(pages, layer)
        return store.revise(
            name, merge_fn(study.stored_or_delivered(store, name), updates)
        )

    # The store may also be an input, so capture the old ranks before updating its tables.
    practices = study.practice_deprivation()
    ranks, crosswalk = run_concurrently(
        spark,
        lambda: merge_lookup(
            stages.DEPRIVATION, "deprivation", lookup_updates.upsert_ranks
        ),
        lambda: merge_lookup("area_crosswalk", "crosswalk", lookup_updates.add_pairs),
    )
    baseline = practices.withColumnsRenamed(
        {"imd19": "imd19_before", "imd_quintile": "quintile_before"}
    )
    reranked = deprivation.with_imd_rank(
        baseline, deprivation.area_ranks(ranks, crosswalk)
    )
    changes = deprivation.with_quintile(reranked.drop("lsoa21cd")).withColumnsRenamed(
        {"imd19": "imd19_after", "imd_quintile": "quintile_after"}
    )
    unranked_exprs = named_exprs(
        before="count_if(imd19_before IS NULL)", after="count_if(imd19_after IS NULL)"
    )
    report("Fallback practices", changes.agg(*unranked_exprs))
    return changes

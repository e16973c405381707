"""Jobs that build the proxy and final fact tables and update their air quality columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rxgradient.operators import air, deprivation, facts, prescribing, quality
from rxgradient.plans import stages
from rxgradient.plans.study import Study
from rxgradient.reporting import report
from rxgradient.runtime import run_concurrently
from rxgradient.sources import service_pages
from rxgradient.sources.store import Store


def build_monthly_facts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write monthly rates per practice and category, enriched with deprivation and air quality."""
    study = Study(spark, data_dir)
    return rebuild_facts(study, Store(spark, store_dir), study.rows)


def rebuild_facts(study: Study, store: Store, prescribing_df: DataFrame) -> DataFrame:
    """Build the :func:`build_monthly_facts` table from ``prescribing_df`` in a single scan."""
    return stages.write_monthly_facts(
        store, *_prepare_fact_inputs(study, prescribing_df, stages.place_practices)
    )


def build_and_write_facts(study: Study, store: Store) -> DataFrame:
    """Write the :func:`build_monthly_facts` table, leaving reporting to the caller."""
    fact_inputs = _prepare_fact_inputs(study, study.rows, stages.practice_context)
    return stages.write_facts(store, facts.monthly_facts(*fact_inputs))


def build_proxy_facts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the facts with overall deprivation values, for when practice locations are unknown."""
    study = Study(spark, data_dir)
    store = Store(spark, store_dir)
    area_names = service_pages.parse_area_names(study.downloads("boundary_pages"))
    classified = prescribing.enrich(study.rows)
    totals, areas, monthly_air = run_concurrently(
        spark,
        lambda: stages.materialize_monthly_totals(
            store.replace(stages.CLASSIFIED, classified)
        ),
        lambda: stages.write_area_summary(store, study.crosswalked(), area_names),
        lambda: study.air,
    )
    facts_df = stages.write_facts(store, facts.proxy_facts(totals, areas, monthly_air))
    report(
        "Stored",
        quality.table_inventory({name: store.read(name) for name in store.names()}),
    )
    return facts_df


def replace_air_quality(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    stations: Sequence[str] | DataFrame = (),
    years: Sequence[int | str] = (),
) -> DataFrame:
    """Load air quality for the given stations and file years and update the stored facts.

    An empty list selects all stations or years. Only the four air quality columns change, and
    placeholders remain only if the selected files contain no concentration values at all.
    """
    study = Study(spark, data_dir)
    store = Store(spark, store_dir)
    facts_df = store.read(stages.FACTS)
    files = stages.select_sensor_files(
        store, study.downloads("sensor_files"), stations, years
    )
    air_quality = stages.write_air_quality(store, files, study.table("air_fallback"))
    return stages.write_facts(
        store,
        facts.replace_air_metrics(facts_df, air.aggregate_air_by_month(air_quality)),
    )


def _prepare_fact_inputs(
    study: Study, prescribing_df: DataFrame, place: Callable[..., DataFrame]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return monthly prescribing totals, practices located by ``place`` and monthly air quality."""

    def build_totals_and_practices() -> tuple[DataFrame, DataFrame]:
        totals = stages.materialize_monthly_totals(prescribing_df)
        ranks = deprivation.area_ranks(
            study.table("deprivation"), study.table("area_crosswalk")
        )
        return totals, place(totals, study.table("postcode_directory"), ranks)

    (totals, practices), monthly_air = run_concurrently(
        study.spark, build_totals_and_practices, lambda: study.air
    )
    return totals, practices, monthly_air

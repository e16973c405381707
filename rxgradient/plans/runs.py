"""End-to-end pipelines for one region: the initial build and the monthly refresh."""

import hashlib
from collections.abc import Callable, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from rxgradient import schemas
from rxgradient.defaults import (
    AUTHORITIES,
    FOCUS_CATEGORY,
    MONTHS_PER_INGEST,
    REGION_TERMS,
)
from rxgradient.errors import JobError, UnusableInputError
from rxgradient.model.training import Boosting
from rxgradient.operators import (
    air,
    deprivation,
    facts,
    geography,
    inequality,
    prescribing,
)
from rxgradient.plans import stages
from rxgradient.plans.facts import rebuild_facts
from rxgradient.plans.landing import ingest_latest_months
from rxgradient.plans.study import Study
from rxgradient.reporting import log
from rxgradient.runtime import run_concurrently
from rxgradient.sources import service_pages
from rxgradient.sources.landing import MonthlyTable
from rxgradient.sources.store import Store


class RegionalRun:
    """Resumable pipeline from raw data to a saved model, for one region and its local authorities.

    Each completed stage writes a marker file to the store. A restarted run skips those stages,
    so a store is tied to a single combination of inputs and settings.
    """

    def __init__(
        self,
        study: Study,
        store: Store,
        terms: Sequence[str] = REGION_TERMS,
        authorities: Sequence[str] = AUTHORITIES,
        settings: Boosting = Boosting(),
    ):
        self.study, self.store = study, store
        self.terms = terms
        self.authorities = authorities
        self.settings = settings
        self._progress = f"{store.root}/_progress"

    def run(self) -> DataFrame:
        """Run the incomplete stages, concurrently within each phase, and return the fact table."""
        self._claim_store()
        phases = (
            (self.raw_rows, self.ranks, self.air_quality),
            (self.practices, self.area_summary),
            (self.proxy_facts,),
            (self.final_facts,),
        )
        for phase in phases:
            run_concurrently(
                self.store.spark, *(partial(self._once, stage) for stage in phase)
            )
        run_concurrently(
            self.store.spark,
            partial(self._once, self.analysis),
            self._model_if_possible,
        )
        return self.store.read(stages.FACTS, schemas.FACTS)

    def raw_rows(self) -> None:
        self.store.replace(
            stages.RAW, prescribing.filter_region(self.study.rows, self.terms)
        )

    def ranks(self) -> None:
        national_df = self.study.table("deprivation")
        regional_df = geography.filter_by_authority(
            national_df, "lad19cd", self.authorities
        )
        stages.write_crosswalked_deprivation(
            self.store, regional_df, self.study.table("area_crosswalk")
        )

    def air_quality(self) -> None:
        files_df = self.study.downloads("sensor_files")
        fallback_df = self.study.table("air_fallback")
        stages.write_air_quality(self.store, files_df, fallback_df)

    def practices(self) -> None:
        stages.write_practices(self.store, self.store.read(stages.RAW))

    def area_summary(self) -> None:
        area_names_df = service_pages.parse_area_names(
            self.study.downloads("boundary_pages")
        )
        stages.write_area_summary(
            self.store, self.store.read(stages.DEPRIVATION), area_names_df
        )

    def proxy_facts(self) -> None:
        areas_df = self.store.read(stages.AREA_SUMMARY)
        stages.write_facts(
            self.store, facts.proxy_facts(self._totals, areas_df, self._air())
        )

    def final_facts(self) -> None:
        self.store.require(stages.PRACTICES)
        crosswalked_df = self.store.read(stages.DEPRIVATION)
        practices_df = stages.place_practices(
            self._totals,
            self.study.table("postcode_directory"),
            deprivation.area_ranks(crosswalked_df, crosswalked_df),
        )
        stages.write_monthly_facts(self.store, self._totals, practices_df, self._air())

    def analysis(self) -> None:
        stages.write_analysis_tables(self.store)

    def model(self) -> None:
        rates_df = facts.filter_facts(
            self.store.read(stages.FACTS, schemas.FACTS), FOCUS_CATEGORY
        )
        stages.train_and_save_model(self.store, rates_df, self.settings)

    def _model_if_possible(self) -> None:
        """Run the model stage, or log a warning and leave it incomplete if there are too few rows.

        The analysis results do not depend on the model, so this does not fail the run.
        """
        try:
            self._once(self.model)
        except UnusableInputError as error:
            log.warning("No model was saved; the next run will try again. %s", error)

    @cached_property
    def _totals(self) -> DataFrame:
        return stages.materialize_monthly_totals(self.store.read(stages.RAW))

    def _air(self) -> DataFrame:
        return air.aggregate_air_by_month(self.store.read(stages.AIR_QUALITY))

    def _once(self, stage: Callable[[], None]) -> None:
        marker_path = f"{self._progress}/{stage.__name__}"
        if self.store.files.exists(marker_path):
            log.info("Stage %s is finished already.", stage.__name__)
            return
        stage()
        self.store.files.touch(marker_path)

    def _claim_store(self) -> None:
        run_config = (
            self.study.data_dir,
            sorted(self.terms),
            sorted(self.authorities),
            self.settings,
        )
        run_marker = f"run-{hashlib.sha256(repr(run_config).encode()).hexdigest()[:16]}"
        markers = self.store.files.children(self._progress)
        if markers and run_marker not in markers:
            raise JobError(
                f"{self.store.root} holds a run with other settings; use a new folder."
            )
        self.store.files.touch(f"{self._progress}/{run_marker}")


def regional_full_run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    terms: Sequence[str] = REGION_TERMS,
    authorities: Sequence[str] = AUTHORITIES,
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Run or resume a region's pipeline and aggregate its facts by quintile and category."""
    run = RegionalRun(
        Study(spark, data_dir), Store(spark, store_dir), terms, authorities, settings
    )
    return inequality.quintile_overview(run.run())


def monthly_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    terms: Sequence[str] = REGION_TERMS,
    months: int = MONTHS_PER_INGEST,
) -> DataFrame:
    """Ingest new months incrementally, then rebuild the practice register and all rates.

    A new month changes list sizes and can shift quintile boundaries, so historical rows change too.
    """
    study = Study(spark, data_dir)
    store = Store(spark, store_dir)
    existing_df = prescribing.filter_region(study.rows, terms)
    MonthlyTable(store).add(prescribing.with_month_key(existing_df))
    prescribing_df = ingest_latest_months(study, store, terms, months)
    _, facts_df = run_concurrently(
        spark,
        lambda: stages.write_practices(store, prescribing_df),
        lambda: rebuild_facts(study, store, prescribing_df),
    )
    return facts_df.select(
        *prescribing.MONTHLY_KEY,
        "items",
        "est_list_size",
        "items_per_1000",
        "lsoa21cd",
        "imd19",
        "imd_quintile",
        "mean_no2",
    )

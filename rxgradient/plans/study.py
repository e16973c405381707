"""Shared transformations from the input tables to enriched rates, the starting point of most jobs."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rxgradient import schemas
from rxgradient.operators import air, deprivation, facts, geography, prescribing
from rxgradient.runtime import run_concurrently
from rxgradient.sources.inputs import read_downloads, read_input
from rxgradient.sources.sensor_files import parse_sensor_readings
from rxgradient.sources.store import Store


class Study:
    """Per-job access to a directory of input tables and the datasets derived from them.

    Only the requested columns and categories are derived, which keeps scans of the
    prescribing table narrow. Each lookup is computed once per job.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir)

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    def stored_or_delivered(self, store: Store, name: str) -> DataFrame:
        """Read a job-maintained lookup table from the store, falling back to the input table."""
        return (
            store.read(name, schemas.INPUT_SCHEMAS[name])
            if store.exists(name)
            else self.table(name)
        )

    def downloads(self, name: str) -> DataFrame:
        return read_downloads(self.spark, self.data_dir, name)

    @cached_property
    def rows(self) -> DataFrame:
        """Prescribing rows for all regions."""
        return self.table("prescribing")

    @cached_property
    def practices(self) -> DataFrame:
        """All practices with their list size, area, IMD rank and quintile."""
        return deprivation.with_quintile(self.ranked_practices())

    @cached_property
    def air(self) -> DataFrame:
        """Monthly mean NO2 and PM2.5 concentrations."""
        return air.aggregate_air_by_month(
            self.station_months(self.downloads("sensor_files"))
        )

    def station_months(self, files_df: DataFrame) -> DataFrame:
        """Return monthly station means, or the fallback values if the sensor files yield none."""
        measured_df = air.station_months(parse_sensor_readings(files_df))
        return air.with_fallback(measured_df, self.table("air_fallback"))

    def crosswalked(self) -> DataFrame:
        """Return the deprivation ranks of 2011 areas, mapped to their 2021 codes."""
        return geography.apply_crosswalk(
            self.table("deprivation"), self.table("area_crosswalk")
        )

    def located_practices(self, labels: Sequence[str] = ()) -> DataFrame:
        """Return all practices with list size, postcode, area and the register columns in ``labels``."""
        practices = prescribing.build_practice_sizes(self.rows, ["postcode", *labels])
        return geography.locate_practices(practices, self.table("postcode_directory"))

    def ranked_practices(self, labels: Sequence[str] = ()) -> DataFrame:
        """Return :meth:`located_practices` joined to the IMD rank of each practice's area."""
        ranks_df = deprivation.area_ranks(
            self.table("deprivation"), self.table("area_crosswalk")
        )
        return deprivation.with_imd_rank(
            self.located_practices(labels).drop("postcode"), ranks_df
        )

    def practice_deprivation(self) -> DataFrame:
        return self.practices.select(
            "organisation_code", "lsoa21cd", "imd19", "imd_quintile"
        )

    def monthly(self, *categories: str, labels: Sequence[str] = ()) -> DataFrame:
        """Aggregate items by month, practice and category, filtered to ``categories`` if given."""
        prescribing_df = (
            prescribing.filter_categories(self.rows, categories)
            if categories
            else self.rows
        )
        monthly_df = prescribing.aggregate_monthly_prescribing(prescribing_df)
        return monthly_df.select(*prescribing.MONTHLY_KEY, "items", *labels)

    def rates(
        self,
        *categories: str,
        labels: Sequence[str] = (),
        practices: DataFrame | None = None
    ) -> DataFrame:
        """Join :meth:`monthly` totals to ``practices`` and compute rates from their list sizes."""
        practices = self.practices if practices is None else practices
        monthly_df = self.monthly(*categories, labels=labels)
        return prescribing.with_rate(facts.with_practice(monthly_df, practices))

    def cohort(self, *categories: str, labels: Sequence[str] = ()) -> DataFrame:
        """Return :meth:`rates` filtered to practices with an IMD rank."""
        return facts.cohort(self.rates(*categories, labels=labels))

    def rates_with_air(self, *categories: str) -> DataFrame:
        """Return :meth:`rates` joined to monthly air quality."""
        rates_df, monthly_air_df = run_concurrently(
            self.spark, lambda: self.rates(*categories), lambda: self.air
        )
        return facts.with_air(rates_df, monthly_air_df)

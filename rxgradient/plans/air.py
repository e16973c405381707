"""Jobs that aggregate downloaded sensor files into monthly air quality data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rxgradient.functions.sql import quote
from rxgradient.operators import air
from rxgradient.operators.joins import union_by_name
from rxgradient.plans import stages
from rxgradient.plans.study import Study
from rxgradient.reporting import report
from rxgradient.runtime import run_concurrently
from rxgradient.sources import sensor_files
from rxgradient.sources.store import Store

ARCHIVE_YEARS = (2023, 2024)


def sensor_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sensor files are usable and which of their columns hold NO2 and PM2.5."""
    return sensor_files.audit_files(Study(spark, data_dir).downloads("sensor_files"))


def read_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dated readings from all usable sensor files in long format."""
    readings_df = sensor_files.parse_sensor_readings(
        Study(spark, data_dir).downloads("sensor_files")
    )
    return readings_df.drop("as_written")


def ingest_air_quality(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    stations: Sequence[str] = (),
    years: Sequence[int | str] = (),
) -> DataFrame:
    """Write monthly means per station, or flagged placeholder values if no file yields any.

    ``stations`` and ``years`` filter the input files; an empty sequence selects all.
    """
    study = Study(spark, data_dir)
    store = Store(spark, store_dir)
    files_df = stages.select_sensor_files(
        store, study.downloads("sensor_files"), stations, years
    )
    return stages.write_air_quality(store, files_df, study.table("air_fallback"))


def air_quality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly NO2 and PM2.5 values aggregated across all stations, with their provenance."""
    return Study(spark, data_dir).air


def air_quality_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and synthetic station-months per pollutant and year."""
    study = Study(spark, data_dir)
    station_months_df = study.station_months(study.downloads("sensor_files"))
    return air.count_by_provenance(station_months_df, ["pollutant", "year"])


def air_quality_with_fallback(
    spark: SparkSession, data_dir: str, archive_years: Sequence[int] = ARCHIVE_YEARS
) -> DataFrame:
    """Load ``archive_years`` as 'archive' and the rest as 'current', each with its own fallback."""
    study = Study(spark, data_dir)
    files_df = study.downloads("sensor_files")
    archive_filter = sensor_files.year_filter_expr(archive_years)

    def load_station_months(load_name: str, file_filter: str) -> DataFrame:
        station_months_df = study.station_months(files_df.filter(file_filter))
        return station_months_df.selectExpr(f"{quote(load_name)} AS load_name", "*")

    loads_df = union_by_name(
        run_concurrently(
            spark,
            lambda: load_station_months("archive", archive_filter),
            lambda: load_station_months("current", f"NOT {archive_filter}"),
        )
    )
    report("Air quality", air.count_by_provenance(loads_df, ["load_name"]))
    return loads_df

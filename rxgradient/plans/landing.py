"""Jobs that discover, read and land monthly prescribing files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxgradient import schemas
from rxgradient.defaults import MONTHS_PER_INGEST, REGION_TERMS
from rxgradient.errors import MissingTableError, UnusableInputError
from rxgradient.functions.sql import named_exprs
from rxgradient.functions.text import month_key
from rxgradient.operators import prescribing, quality
from rxgradient.operators.prescribing import MONTHLY_SUM_EXPRS, with_month_key
from rxgradient.plans import stages
from rxgradient.plans.study import Study
from rxgradient.reporting import log, report
from rxgradient.runtime import materialize
from rxgradient.sources import catalogue, folders, prescribing_files
from rxgradient.sources.filesystem import FileSystem
from rxgradient.sources.landing import MonthlyTable
from rxgradient.sources.store import Store

# Columns returned by the landing jobs. The stored rows retain all source columns.
LANDED_COLUMNS = (
    "month_key",
    "file_id",
    "year_month",
    "icb_code",
    "practice_code",
    "practice_name",
    "bnf_chemical_substance_code",
    "items",
    "nic",
    "actual_cost",
)


def latest_resources(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    months: int = MONTHS_PER_INGEST,
) -> DataFrame:
    """Return the latest monthly CSV resources and download URLs for each catalogue response."""
    responses = Study(spark, data_dir).table("catalogue_responses")
    failed_responses = catalogue.get_failed_responses(responses)
    Store(spark, store_dir).report(
        "failed_responses", "Catalogue response ignored", failed_responses
    )
    return catalogue.get_latest_resources(responses, months)


def pending_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """List monthly catalogue resources not yet loaded, with their downloaded file count and size."""
    study = Study(spark, data_dir)
    response = catalogue.get_latest_response(study.table("catalogue_responses"))
    resources = catalogue.extract_csv_resources(response)
    loaded_months = with_month_key(study.rows.select("resource_name").distinct())
    file_stats = (
        study.table("prescribing_files")
        .groupBy(*named_exprs(name="resource_name"))
        .agg(*named_exprs(files="count(*)", total_bytes="sum(length(content))"))
    )
    return (
        resources.filter("name != ''")
        .select("name", "month_key")
        .distinct()
        .join(loaded_months, "month_key", "left_anti")
        .join(file_stats, "name", "left")
        .fillna(0)
    )


def prescribing_file_layouts(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = REGION_TERMS
) -> DataFrame:
    """Return each downloaded file's board columns and count of records matching the region."""
    files = Study(spark, data_dir).downloads("prescribing_files")
    return prescribing_files.describe_file_layouts(files, terms)


def read_prescribing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the downloaded CSV files into one typed table, allowing for differing headers."""
    records = prescribing_files.parse_file_records(
        Study(spark, data_dir).downloads("prescribing_files")
    )
    typed_records = prescribing_files.cast_to_schema(records)
    return typed_records.select("file_id", *schemas.PRESCRIBING_RECORD.names)


def filter_region(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = REGION_TERMS
) -> DataFrame:
    """Filter the national prescribing table to rows whose board columns match the region."""
    return prescribing.filter_region(Study(spark, data_dir).rows, terms)


def land_monthly_partitions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the national rows partitioned by source month and return the stored monthly totals."""
    landing_table = MonthlyTable(Store(spark, store_dir))
    landing_table.write(with_month_key(Study(spark, data_dir).rows))
    agg_exprs = named_exprs(row_count="count(*)", **MONTHLY_SUM_EXPRS)
    return landing_table.read().groupBy("month_key", "year_month").agg(*agg_exprs)


def ingest_prescribing_months(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    terms: Sequence[str] = REGION_TERMS,
    months: int = MONTHS_PER_INGEST,
) -> DataFrame:
    """Land the region's records for the latest catalogue months and reload the raw table."""
    raw_df = ingest_latest_months(
        Study(spark, data_dir), Store(spark, store_dir), terms, months
    )
    return raw_df.select(*LANDED_COLUMNS)


def backfill_months(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    terms: Sequence[str] = REGION_TERMS,
) -> DataFrame:
    """Land all downloaded months missing from the store and return each resource's status.

    The job is safe to interrupt and rerun: completed months are skipped, and partially written
    or empty months are retried.
    """
    files = Study(spark, data_dir).downloads("prescribing_files")
    landing_table = MonthlyTable(Store(spark, store_dir))
    landed_resources = [
        name
        for (name,) in landing_table.read().select("resource_name").distinct().collect()
    ]
    pending_files = files.filter(~F.col("resource_name").isin(landed_resources))
    rows, statuses = prescribing_files.parse_regional_rows_with_status(
        pending_files, terms
    )
    log.info("Newly landed months: %s", ", ".join(landing_table.add(rows)) or "none")

    totals = (
        landing_table.read()
        .groupBy("resource_name")
        .agg(*named_exprs(kept="count(*)", items="sum(items)"))
    )
    return (
        files.select("resource_name")
        .distinct()
        .join(statuses, "resource_name", "left")
        .join(totals, "resource_name", "left")
        .selectExpr(
            "resource_name",
            "IF(kept > 0, 'landed', status) AS status",
            "coalesce(kept, 0) AS row_count",
            "items",
        )
    )


def land_csv_folder(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    terms: Sequence[str] = REGION_TERMS,
) -> DataFrame:
    """Land the region's records from monthly CSV files of any size and reload the raw table.

    ``data_dir`` contains a ``RESOURCE NAME.csv`` file or a folder of files for each month. Headers
    may differ between files. Months that have already been landed are not read.
    """
    store = Store(spark, store_dir)
    landing_table = MonthlyTable(store)
    month_by_entry = _list_monthly_entries(spark, data_dir)
    landed_months = set(landing_table.months())
    if pending_entries := [
        entry for entry, month in month_by_entry.items() if month not in landed_months
    ]:
        records = prescribing_files.read_folder_records(
            spark, data_dir, pending_entries, terms
        )
        landing_table.write(
            prescribing_files.cast_to_schema(
                prescribing_files.filter_region_records(records, terms)
            )
        )
    raw_df = _reload_raw_table(store, landing_table, set(month_by_entry.values()))
    return raw_df.select("month_key", *schemas.PRESCRIBING_RECORD.names)


def import_downloads(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Import each folder of downloaded files into the input table of the same name."""
    store = Store(spark, store_dir)
    entries = FileSystem(spark, data_dir).children(data_dir)
    tables = {
        name: store.replace(name, reader(spark, f"{data_dir}/{name}"))
        for name, reader in folders.READERS.items()
        if name in entries
    }
    if not tables:
        raise MissingTableError(
            f"{data_dir} has none of the folders {', '.join(folders.READERS)}."
        )
    return quality.table_inventory(tables)


def replace_reissued_months(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge downloaded months into the stored national table, overwriting reissued months."""
    study = Study(spark, data_dir)
    national_table = MonthlyTable(
        Store(spark, store_dir), "national_months", key="resource_name"
    )
    national_table.add(study.rows)
    counts = (
        national_table.read()
        .groupBy("resource_name")
        .agg(*named_exprs(rows_before="count(*)"))
    )
    counts_before = materialize(counts)

    records = prescribing_files.parse_file_records(study.downloads("prescribing_files"))
    written_resources = national_table.write(prescribing_files.cast_to_schema(records))

    agg_exprs = named_exprs(
        rows_after="count(*)",
        items=MONTHLY_SUM_EXPRS["items"],
        nic=MONTHLY_SUM_EXPRS["nic"],
    )
    totals_after = national_table.read().groupBy("resource_name").agg(*agg_exprs)
    action = (
        F.when(F.col("rows_before").isNull(), "added")
        .when(F.col("resource_name").isin(written_resources), "replaced")
        .otherwise("kept")
    )
    return (
        totals_after.join(counts_before, "resource_name", "left")
        .select(
            "resource_name",
            action.alias("action"),
            "rows_before",
            *totals_after.columns[1:],
        )
        .fillna({"rows_before": 0})
    )


def ingest_latest_months(
    study: Study, store: Store, terms: Sequence[str], months: int
) -> DataFrame:
    """Land any of the latest months not yet landed, then overwrite and return the raw table."""
    response = catalogue.get_latest_response(study.table("catalogue_responses"))
    resources = catalogue.get_latest_resources(response, months).collect()
    if not resources and response.isEmpty():
        raise UnusableInputError(
            "No catalogue response was successful, so no month can be chosen."
        )

    landing_table = MonthlyTable(store)
    files = study.downloads("prescribing_files")
    selected_files = files.filter(
        F.col("resource_name").isin([resource.name for resource in resources])
    )
    land_files(selected_files, landing_table, terms)
    return _reload_raw_table(
        store, landing_table, {resource.month_key for resource in resources}
    )


def land_files(
    files: DataFrame, landing_table: MonthlyTable, terms: Sequence[str]
) -> None:
    """Land the regional records in ``files``, skipping already landed months before parsing."""
    pending_files = with_month_key(files).filter(
        ~F.col("month_key").isin(landing_table.months())
    )
    written_months = landing_table.write(
        prescribing_files.parse_regional_rows(pending_files, terms)
    )
    log.info("Newly landed months: %s", ", ".join(written_months) or "none")


def _list_monthly_entries(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map each CSV file and subfolder directly inside ``folder`` to its month key."""
    fs = FileSystem(spark, folder)
    if not fs.exists(folder):
        raise MissingTableError(f"The folder of monthly files, {folder}, is missing.")
    entries = [
        entry
        for entry in fs.children(folder)
        if not entry.startswith(("_", "."))
        and (entry.endswith(".csv") or fs.is_folder(f"{folder}/{entry}"))
    ]
    entries_df = spark.range(1).select(
        F.explode(F.lit(entries).cast("array<string>")).alias("entry")
    )
    month_key_expr = month_key(prescribing_files.resource_name("entry"))
    return dict(entries_df.selectExpr("entry", month_key_expr).collect())


def _reload_raw_table(
    store: Store, landing_table: MonthlyTable, expected_months: set[str]
) -> DataFrame:
    """Overwrite the raw table with all landed months, warning about missing ``expected_months``."""
    for month in sorted(expected_months - set(landing_table.months())):
        log.warning(
            "Nothing was landed for %s: its files have no board columns or no regional records."
            " The next run will try it again.",
            month,
        )
    raw_df = store.replace(stages.RAW, landing_table.read())
    report("Loaded", quality.table_inventory({stages.RAW: raw_df}))
    return raw_df

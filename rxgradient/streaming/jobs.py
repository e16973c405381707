"""Streaming job definitions. Each takes a stream and a store, and can run once or continuously."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rxgradient import schemas
from rxgradient.defaults import REGION_TERMS
from rxgradient.functions.sql import named_exprs
from rxgradient.operators import air, prescribing
from rxgradient.operators.facts import with_practice
from rxgradient.operators.prescribing import MONTHLY_KEY, MONTHLY_SUM_EXPRS
from rxgradient.runtime import bounded_writes, materialize
from rxgradient.sources.prescribing_files import parse_regional_rows
from rxgradient.sources.sensor_files import parse_sensor_readings
from rxgradient.sources.store import Store, create_empty_table
from rxgradient.streaming.upserts import UpsertTable

_RATES_SCHEMA = schemas.table(
    year=schemas.INT,
    month=schemas.INT,
    practice_code=schemas.STRING,
    drug_category=schemas.STRING,
    items=schemas.LONG,
    est_list_size=schemas.DOUBLE,
    items_per_1000=schemas.DOUBLE,
)

_QUINTILE_KEY = ("year", "month", "imd_quintile", "drug_category")
_QUINTILE_TOTALS_SCHEMA = schemas.table(
    year=schemas.INT,
    month=schemas.INT,
    imd_quintile=schemas.INT,
    drug_category=schemas.STRING,
    row_count=schemas.LONG,
    items=schemas.LONG,
    actual_cost=schemas.MONEY_TOTAL,
)


@dataclass(frozen=True)
class StreamJob:
    """A stream and its sink. The checkpoint is kept in the store, so a new run resumes from it."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    backlog_settings: Callable[[], AbstractContextManager[None]] = nullcontext

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the stored table."""
        with self.backlog_settings():
            self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()

    def watch(self, interval: str = "1 minute") -> StreamingQuery:
        """Poll for new files every ``interval`` until the returned query is stopped."""
        return self.writer.trigger(processingTime=interval).start()


def land_prescribing(
    files_df: DataFrame, store: Store, terms: Sequence[str] = REGION_TERMS
) -> StreamJob:
    """Append each new CSV file's regional records to their month partition, exactly once."""
    name = "streamed_months"
    regional_df = parse_regional_rows(files_df, terms)
    writer = (
        _create_stream_writer(regional_df, store, name)
        .format("parquet")
        .partitionBy("month_key")
    )

    def read_landed() -> DataFrame:
        if not store.files.exists(store.path(name)):
            return create_empty_table(store.spark, regional_df.schema)
        landed_df = store.spark.read.schema(regional_df.schema).parquet(
            store.path(name)
        )
        return landed_df.fillna({"month_key": ""})

    sink_writer = writer.option("path", store.path(name))
    return StreamJob(
        sink_writer, read_landed, lambda: bounded_writes(regional_df.sparkSession)
    )


def monthly_prescribing(prescribing_df: DataFrame, store: Store) -> StreamJob:
    """Maintain monthly totals per practice and drug category."""
    totals_df = prescribing.aggregate_monthly_prescribing(prescribing_df)
    return _create_upsert_job(totals_df, store, "monthly_prescribing", MONTHLY_KEY)


def stream_practice_register(prescribing_df: DataFrame, store: Store) -> StreamJob:
    """Maintain the practice register. Each label takes the maximum value seen, not the latest."""
    max_exprs = {
        label: f"max({source})"
        for label, source in prescribing.REGISTER_LABEL_COLUMNS.items()
    }
    practices_df = (
        prescribing_df.filter("practice_code IS NOT NULL")
        .groupBy(*named_exprs(organisation_code="practice_code"))
        .agg(*named_exprs(**max_exprs, prescribing_rows="count(*)"))
    )
    return _create_upsert_job(
        practices_df, store, "practice_register", ["organisation_code"]
    )


def monthly_rates(prescribing_df: DataFrame, store: Store) -> StreamJob:
    """Maintain monthly rates. New items change a practice's list size, so all its rates are recomputed."""
    name = "monthly_rates"
    table = UpsertTable(store, name, _RATES_SCHEMA, MONTHLY_KEY)

    def upsert_rates(batch_df: DataFrame, batch_id: int) -> None:
        sum_exprs = named_exprs(items="sum(items)")
        incoming_df = materialize(batch_df.groupBy(*MONTHLY_KEY).agg(*sum_exprs))
        existing_df = table.read(among=incoming_df.select("practice_code")).select(
            *incoming_df.columns
        )
        totals_df = (
            incoming_df.unionByName(existing_df).groupBy(*MONTHLY_KEY).agg(*sum_exprs)
        )
        table.upsert(prescribing.compute_monthly_rates(totals_df), batch_id)

    projected_df = _with_period_and_category(prescribing_df).select(
        *MONTHLY_KEY, "items"
    )
    return StreamJob(
        _create_stream_writer(projected_df, store, name).foreachBatch(upsert_rates),
        table.read,
    )


def quintile_totals(
    prescribing_df: DataFrame, practices_df: DataFrame, store: Store
) -> StreamJob:
    """Maintain running item and cost totals per month, quintile and drug category.

    Quintiles come from the static ``practices_df`` lookup. Each batch is pre-aggregated per
    practice before the join, so a high-volume practice does not cause skew.
    """
    name = "quintile_totals"
    table = UpsertTable(store, name, _QUINTILE_TOTALS_SCHEMA, _QUINTILE_KEY)
    quintiles_df = practices_df.select("organisation_code", "imd_quintile")
    sum_exprs = {
        "row_count": "sum(row_count)",
        **{column: MONTHLY_SUM_EXPRS[column] for column in ("items", "actual_cost")},
    }

    def upsert_totals(batch_df: DataFrame, batch_id: int) -> None:
        monthly_df = batch_df.groupBy(*MONTHLY_KEY).agg(*named_exprs(**sum_exprs))
        incoming_df = with_practice(monthly_df, quintiles_df).select(
            *_QUINTILE_TOTALS_SCHEMA.names
        )
        totals_df = (
            incoming_df.unionByName(table.read())
            .groupBy(*_QUINTILE_KEY)
            .agg(*named_exprs(**sum_exprs))
        )
        table.upsert(totals_df, batch_id)

    projected_df = _with_period_and_category(prescribing_df).selectExpr(
        *MONTHLY_KEY, "1L AS row_count", "items", "actual_cost"
    )
    return StreamJob(
        _create_stream_writer(projected_df, store, name).foreachBatch(upsert_totals),
        table.read,
    )


def air_quality(files_df: DataFrame, store: Store) -> StreamJob:
    """Maintain monthly means per station. Invalid files are skipped."""
    means_df = air.station_months(parse_sensor_readings(files_df))
    return _create_upsert_job(means_df, store, "station_months", air.STATION_MONTH_KEY)


def _with_period_and_category(df: DataFrame) -> DataFrame:
    return prescribing.with_drug_category(prescribing.with_period(df))


def _create_stream_writer(
    stream_df: DataFrame, store: Store, name: str
) -> DataStreamWriter:
    return stream_df.writeStream.option(
        "checkpointLocation", store.folder("checkpoints").path(name)
    )


def _create_upsert_job(
    aggregated_df: DataFrame, store: Store, name: str, key_columns: Sequence[str]
) -> StreamJob:
    table = UpsertTable(store, name, aggregated_df.schema, key_columns)
    writer = (
        _create_stream_writer(aggregated_df, store, name)
        .outputMode("update")
        .foreachBatch(table.upsert)
    )
    return StreamJob(writer, table.read)

"""Pipeline stages that build stored tables from other tables, shared by jobs and full runs.

Each stage reads its upstream tables from the store and raises an error naming any that are missing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxgradient import schemas
from rxgradient.defaults import FOCUS_CATEGORY
from rxgradient.errors import UnusableInputError
from rxgradient.functions.sql import named_exprs
from rxgradient.model import evaluation, features, scoring, splits
from rxgradient.model.training import Boosting, fit_model
from rxgradient.operators import (
    air,
    deprivation,
    facts,
    geography,
    inequality,
    outliers,
    prescribing,
    quality,
)
from rxgradient.operators.joins import join_null_safe, semi_join
from rxgradient.reporting import report
from rxgradient.runtime import (
    run_concurrently,
    materialize,
    materialize_lookup,
    use_small_input_splits,
)
from rxgradient.sources import sensor_files
from rxgradient.sources.exports import export_csv
from rxgradient.sources.store import Store

RAW = "prescribing"
CLASSIFIED = "prescribing_classified"
PRACTICES = "practices"
DEPRIVATION = "deprivation"
BOUNDARIES = "boundaries"
AREA_SUMMARY = "area_summary"
AIR_QUALITY = "air_quality"
FACTS = "facts"
QUINTILE_RATES = "quintile_rates"
OUTLIERS = "outlier_practices"
MODEL = "rate_model"
MODEL_SUMMARY = "model_summary"
ATTRIBUTIONS = "model_attributions"
IMPORTANCE = "model_importance"
PROVENANCE = "findings_provenance"


def write_practices(store: Store, prescribing_df: DataFrame) -> DataFrame:
    """Overwrite the practice register and its CSV export."""
    register_df = prescribing.build_practice_register(prescribing_df)
    stored_df = store.replace(PRACTICES, register_df, order=["organisation_code"])
    export_csv(store, PRACTICES, stored_df)
    return stored_df


def write_crosswalked_deprivation(
    store: Store, ranks: DataFrame, crosswalk_df: DataFrame
) -> DataFrame:
    """Overwrite the deprivation table with ``ranks`` mapped to 2021 codes; report unmatched areas."""
    stored_df = store.replace(
        DEPRIVATION, geography.apply_crosswalk(ranks, crosswalk_df)
    )
    unmatched_df = stored_df.filter("lsoa21cd IS NULL").select("lsoa11cd", "lad19cd")
    run_concurrently(
        store.spark,
        lambda: report(
            "Crosswalk",
            quality.count_lookup_matches("crosswalk", stored_df, "lsoa21cd"),
        ),
        lambda: store.report("unmatched_areas", "No 2021 code", unmatched_df),
    )
    return stored_df


def select_sensor_files(
    store: Store,
    files_df: DataFrame,
    stations: Sequence[str] | DataFrame,
    years: Sequence[int | str],
) -> DataFrame:
    """Filter sensor files by station and year, and report requested stations that have no files.

    An empty list disables that filter. For many stations, pass a DataFrame with a ``station`` column.
    """
    files_df = sensor_files.with_station(
        files_df.filter(sensor_files.year_filter_expr(years)) if years else files_df
    )
    if not isinstance(stations, DataFrame):
        if not stations:
            return files_df
        stations = store.spark.range(1).select(
            F.explode(F.lit(list(stations))).alias("station")
        )
    stations = materialize_lookup(stations.select("station"))
    missing_stations_df = stations.subtract(files_df.select("station"))
    store.report("stations_without_files", "No sensor file", missing_stations_df)
    return semi_join(files_df, stations, "station")


def write_air_quality(
    store: Store, files_df: DataFrame, fallback_df: DataFrame
) -> DataFrame:
    """Overwrite the monthly station means and report the files skipped in the same scan."""
    readings_df = sensor_files.parse_sensor_readings(files_df, with_skipped=True)
    totals = materialize(air.station_totals(readings_df, ["skipped"]))
    skipped_df = totals.filter("skipped IS NOT NULL").select("skipped.*")
    stored_df, _ = run_concurrently(
        store.spark,
        lambda: store.replace(
            AIR_QUALITY, air.with_fallback(air.station_means(totals), fallback_df)
        ),
        lambda: store.report("skipped_files", "Sensor file skipped", skipped_df),
    )
    report("Air quality", air.count_by_provenance(stored_df))
    return stored_df


def write_area_summary(
    store: Store, crosswalked_df: DataFrame, area_names_df: DataFrame
) -> DataFrame:
    """Overwrite the table of area names and quintiles, sorted least deprived first."""
    summary_df = deprivation.area_quintiles(crosswalked_df, area_names_df)
    return store.replace(AREA_SUMMARY, summary_df, order=deprivation.area_sort_order())


def materialize_monthly_totals(prescribing_df: DataFrame) -> DataFrame:
    """Aggregate prescribing rows into monthly totals and checkpoint the result.

    The totals include each practice's items and maximum postcode, so the facts need no second scan.
    Each task sorts the rows it aggregates, so small input splits keep task size bounded as data grows.
    """
    with use_small_input_splits(prescribing_df.sparkSession):
        return materialize(prescribing.aggregate_monthly_prescribing(prescribing_df))


def write_facts(store: Store, facts_df: DataFrame) -> DataFrame:
    """Overwrite the fact table, sorted by key to enable data skipping on month and practice."""
    return store.replace(
        FACTS, facts_df, [F.asc_nulls_last(key) for key in prescribing.MONTHLY_KEY]
    )


def practice_context(
    totals: DataFrame, directory: DataFrame, ranks: DataFrame
) -> DataFrame:
    """Build the fact table's practice lookup: list size, area, IMD rank and quintile."""
    located_df = geography.locate_practices(
        prescribing.build_practice_sizes(totals), directory
    )
    return deprivation.with_quintile(deprivation.with_imd_rank(located_df, ranks))


def place_practices(
    totals: DataFrame, directory: DataFrame, ranks: DataFrame
) -> DataFrame:
    """Build :func:`practice_context` and log match counts; raise if no practice postcode matches."""
    practices_df = practice_context(totals, directory, ranks)
    counts_df = practices_df.rollup("imd_quintile").agg(
        *named_exprs(
            practices="count(*)", located="count(lsoa21cd)", ranked="count(imd19)"
        )
    )
    quintile_counts = report(
        "Practices (no quintile is the total)", counts_df.orderBy("imd_quintile")
    )
    any_located = any(row.located for row in quintile_counts)
    if (
        not any_located
        and geography.filter_to_practice_postcodes(directory, practices_df).isEmpty()
    ):
        raise UnusableInputError("No practice's postcode is in the postcode directory.")
    return practices_df


def write_monthly_facts(
    store: Store, totals: DataFrame, practices_df: DataFrame, monthly_air_df: DataFrame
) -> DataFrame:
    """Overwrite the fact table with its final version and log data quality metrics for it."""
    stored_df = write_facts(
        store, facts.monthly_facts(totals, practices_df, monthly_air_df)
    )
    profile_df = inequality.rate_profile(facts.filter_facts(stored_df, FOCUS_CATEGORY))
    run_concurrently(
        store.spark,
        lambda: report(
            "Facts with an area",
            quality.count_lookup_matches("facts", stored_df, "lsoa21cd"),
        ),
        lambda: report(f"Rates of {FOCUS_CATEGORY}", profile_df),
        lambda: report("Coverage", quality.coverage_counts(stored_df)),
    )
    return stored_df


def write_quintile_rates(store: Store, cohort_df: DataFrame) -> DataFrame:
    """Overwrite the table of mean rates per quintile and drug category."""
    return store.replace(QUINTILE_RATES, inequality.quintile_category_rates(cohort_df))


def write_outliers(store: Store, cohort_df: DataFrame) -> DataFrame:
    """Overwrite the table of outlier practices, sorted by descending z-score."""
    outliers_df = outliers.find_outlier_practices(
        facts.filter_facts(cohort_df, FOCUS_CATEGORY)
    )
    return store.replace(
        OUTLIERS, outliers_df, order=[F.desc("z_score"), "practice_code"]
    )


def write_analysis_tables(store: Store) -> None:
    """Derive the quintile rate and outlier tables from the stored facts."""
    cohort_df = facts.cohort(store.read(FACTS, schemas.FACTS))
    run_concurrently(
        store.spark,
        lambda: write_quintile_rates(store, cohort_df),
        lambda: write_outliers(store, cohort_df),
    )


def build_training_set(rates_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build feature rows from rates with air quality; return them with the outlier flags applied."""
    required_columns = (
        "drug_category",
        *features.ROW_KEY,
        *features.FEATURES,
        "items_per_1000",
    )
    cohort_df = materialize(facts.cohort(rates_df).select(*required_columns))
    outlier_flags_df = outliers.flag_outliers(cohort_df)
    return features.build_feature_rows(cohort_df, outlier_flags_df), outlier_flags_df


def train_and_save_model(
    store: Store, rates_df: DataFrame, settings: Boosting = Boosting()
) -> DataFrame:
    """Evaluate a model of one category's rates, refit it on all rows and save it with attributions.

    Returns the feature rows with their predictions, the test metrics and the top features.
    """
    features_df, outlier_flags_df = build_training_set(rates_df)
    excluded_df = outlier_flags_df.filter("excluded").select(
        "practice_code", "mean_rate", "z_score"
    )
    features_df, _ = run_concurrently(
        store.spark,
        lambda: materialize(features_df),
        lambda: store.report(
            "excluded_practices", "Excluded from the model", excluded_df
        ),
    )
    splits.require_min_rows(features_df.count())
    # The two fits are independent. The refitted model is saved only after evaluation succeeds.
    (evaluated_df, metrics_df), refitted_model = run_concurrently(
        store.spark,
        lambda: evaluation.evaluate(features_df, settings),
        lambda: fit_model(features_df, settings),
    )

    trees_df = store.replace(MODEL, refitted_model)
    attributions_df = scoring.attributions(
        features_df.select(*features.ROW_KEY, *features.FEATURES), trees_df
    )
    stored_df = store.replace(ATTRIBUTIONS, attributions_df)
    importance_df = store.replace(
        IMPORTANCE, scoring.rank_feature_importance(stored_df)
    )
    ranked_features = report("Feature importance", importance_df.orderBy("position"))

    top_features = F.lit(",".join(row.feature for row in ranked_features if row.is_top))
    summary_df = store.replace(
        MODEL_SUMMARY, metrics_df.withColumn("top_features", top_features)
    )
    report("Model", summary_df)
    return join_null_safe(scoring.with_prediction(evaluated_df, trees_df), summary_df)

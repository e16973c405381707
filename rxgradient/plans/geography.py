"""Jobs that load and maintain the rank, boundary, crosswalk and postcode lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rxgradient import schemas
from rxgradient.defaults import AUTHORITIES
from rxgradient.errors import UnusableInputError
from rxgradient.functions.sql import named_exprs, quote
from rxgradient.operators import geography, lookup_updates
from rxgradient.operators.joins import semi_join, union_by_name
from rxgradient.operators.prescribing import build_practice_sizes
from rxgradient.plans import stages
from rxgradient.plans.study import Study
from rxgradient.runtime import run_concurrently, materialize
from rxgradient.sources import service_pages
from rxgradient.sources.store import Store


def service_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each downloaded service page so that failed pages can be retried."""
    study = Study(spark, data_dir)
    pages = union_by_name(
        study.downloads(f"{source}_pages").selectExpr("*", f"{quote(source)} AS source")
        for source in ("lookup", "boundary")
    )
    page_statuses = service_pages.with_page_status(pages)
    return page_statuses.select("source", "page_id", "layer", "status", "features")


def read_lookup_features(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse the features of all lookup pages into typed rows and report pages without features."""
    pages = Study(spark, data_dir).downloads("lookup_pages")
    _report_pages_without_features(Store(spark, store_dir), pages, "lookup")
    return service_pages.parse_lookup_features(pages).drop("fetched_at")


def read_boundaries(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the latest name and GeoJSON boundary of each 2021 area and report empty pages."""
    pages = Study(spark, data_dir).downloads("boundary_pages")
    _report_pages_without_features(Store(spark, store_dir), pages, "boundary")
    return service_pages.parse_boundaries(pages)


def ingest_deprivation(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    authorities: Sequence[str] = AUTHORITIES,
) -> DataFrame:
    """Write the authorities' deprivation ranks. A failed fetch leaves the existing table intact."""
    pages = (
        Study(spark, data_dir).downloads("lookup_pages").filter("layer = 'deprivation'")
    )
    features = geography.filter_by_authority(
        service_pages.parse_lookup_features(pages), "lad19cd", authorities
    )
    ranks = materialize(features.select(*schemas.DEPRIVATION.names).distinct())
    store = Store(spark, store_dir)
    _require_features(
        store, ranks, pages, "deprivation", f"ranks for {', '.join(authorities)}"
    )
    return store.replace(stages.DEPRIVATION, ranks)


def ingest_boundaries(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    authorities: Sequence[str] = AUTHORITIES,
) -> DataFrame:
    """Write the boundaries of the areas that the authority lookup maps to ``authorities``."""
    study = Study(spark, data_dir)
    store = Store(spark, store_dir)
    pages = study.downloads("lookup_pages").filter("layer = 'authority'")
    features = geography.filter_by_authority(
        service_pages.parse_lookup_features(pages), "ltla22cd", authorities
    )
    areas = materialize(features.select("lsoa21cd").dropna())
    _require_features(
        store, areas, pages, "authority", f"areas for {', '.join(authorities)}"
    )
    boundaries = service_pages.parse_boundaries(study.downloads("boundary_pages"))
    return store.replace(stages.BOUNDARIES, semi_join(boundaries, areas, "lsoa21cd"))


def ingest_reference_data(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    authorities: Sequence[str] = AUTHORITIES,
) -> DataFrame:
    """Write the authorities' ranks and boundaries and the practice register, and return counts."""
    store = Store(spark, store_dir)
    prescribing_df = Study(spark, data_dir).rows
    ranks, boundaries, practices = run_concurrently(
        spark,
        lambda: ingest_deprivation(spark, data_dir, store.root, authorities),
        lambda: ingest_boundaries(spark, data_dir, store.root, authorities),
        lambda: stages.write_practices(store, prescribing_df),
    )
    outputs = (
        (stages.DEPRIVATION, ranks, "lsoa11cd"),
        (stages.BOUNDARIES, boundaries, "lsoa21cd"),
        (stages.PRACTICES, practices, "organisation_code"),
    )
    return union_by_name(
        table.agg(
            *named_exprs(
                output_name=quote(name),
                row_count="count(*)",
                distinct_codes=f"count(DISTINCT {key_col})",
            )
        )
        for name, table, key_col in outputs
    )


def crosswalk_deprivation(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Add 2021 area codes to the stored deprivation ranks, falling back to the input table."""
    study = Study(spark, data_dir)
    store = Store(spark, store_dir)
    ranks = study.stored_or_delivered(store, stages.DEPRIVATION)
    return stages.write_crosswalked_deprivation(
        store, ranks, study.table("area_crosswalk")
    )


def crosswalk_area_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the groups of areas connected by splits, merges and boundary changes."""
    study = Study(spark, data_dir)
    return geography.summarise_area_groups(
        study.table("area_crosswalk"), study.table("deprivation")
    )


def postcodes_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """The national postcode directory cut down to the postcodes of practices."""
    study = Study(spark, data_dir)
    return geography.filter_to_practice_postcodes(
        study.table("postcode_directory"), build_practice_sizes(study.rows)
    )


def locate_practices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each practice's normalised postcode and 2021 area."""
    practices = Study(spark, data_dir).located_practices()
    return practices.select("organisation_code", "postcode", "lsoa21cd")


def refresh_postcode_directory(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert fetched postcodes into the stored directory and return the outcome per postcode."""
    study = Study(spark, data_dir)
    store = Store(spark, store_dir)
    table_name = "postcode_directory"
    existing = geography.deduplicate_postcodes(
        study.stored_or_delivered(store, table_name)
    )
    updates = service_pages.parse_layer_features(
        study.downloads("lookup_pages"), "postcode"
    )
    merged = materialize(lookup_updates.upsert_postcodes(existing, updates))
    store.revise(table_name, merged.selectExpr("postcode AS pcds", "lsoa21cd"))
    return merged


def _report_pages_without_features(
    store: Store, pages: DataFrame, kind: str
) -> DataFrame:
    failed_pages = service_pages.find_pages_without_features(pages)
    return store.report(
        f"featureless_{kind}_pages", f"No features on {kind} page", failed_pages
    )


def _require_features(
    store: Store, found: DataFrame, pages: DataFrame, layer: str, description: str
) -> None:
    if found.isEmpty():
        failed_pages = _report_pages_without_features(store, pages, layer)
        error = failed_pages.selectExpr("mode(error, true)").first()[0] or "none"
        raise UnusableInputError(
            f"The geography service gave no {description}. Its most frequent error: {error}"
        )

"""Jobs that build the tables for the dashboard's map, charts and practice explorer."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rxgradient import schemas
from rxgradient.defaults import DASHBOARD_CATEGORIES, FOCUS_CATEGORY, MAP_METRICS
from rxgradient.errors import UnusableInputError
from rxgradient.functions.sql import named_exprs, quote
from rxgradient.operators import (
    correlation,
    explorer,
    facts,
    inequality,
    maps,
    panels,
    prescribing,
)
from rxgradient.operators.joins import union_by_name
from rxgradient.plans import stages
from rxgradient.plans.facts import build_and_write_facts
from rxgradient.plans.study import Study
from rxgradient.reporting import log
from rxgradient.runtime import run_concurrently, materialize, materialize_lookup
from rxgradient.sources import exports, service_pages
from rxgradient.sources.store import Store, create_empty_table

DASHBOARD_TABLES = {
    stages.FACTS: schemas.FACTS,
    stages.QUINTILE_RATES: schemas.QUINTILE_RATES,
    stages.PRACTICES: schemas.PRACTICES,
    stages.BOUNDARIES: schemas.BOUNDARIES,
}


def load_tables(store: Store) -> dict[str, DataFrame]:
    """Load the dashboard tables. Unpublished tables are returned empty so pages still render."""
    return {
        name: store.read_or_empty(name, schema)
        for name, schema in DASHBOARD_TABLES.items()
    }


def publish_dashboard_tables(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Overwrite the four dashboard tables and return their row counts before and after."""
    study = Study(spark, data_dir)
    store = Store(spark, store_dir)
    rows_before = {name: table.count() for name, table in load_tables(store).items()}

    boundaries = service_pages.parse_boundaries(study.downloads("boundary_pages"))
    run_concurrently(
        spark,
        lambda: stages.write_quintile_rates(
            store, facts.cohort(build_and_write_facts(study, store))
        ),
        lambda: store.replace(
            stages.PRACTICES, prescribing.build_practice_register(study.rows)
        ),
        lambda: store.replace(stages.BOUNDARIES, boundaries),
    )
    return union_by_name(
        table.agg(
            *named_exprs(
                table_name=quote(name),
                rows_before=f"{rows_before[name]}L",
                rows_after="count(*)",
                column_count=str(len(table.columns)),
            )
        )
        for name, table in load_tables(store).items()
    )


def dashboard_panels(
    spark: SparkSession,
    data_dir: str,
    category: str = FOCUS_CATEGORY,
    metric: str = MAP_METRICS[0],
    practice_name: str | None = None,
) -> DataFrame:
    """Build the map, gradient, trend and scatter panels for a selection from published tables only.

    ``data_dir`` is the store written by :func:`publish_dashboard_tables`. If a panel's tables are
    not published, the panel is left empty and a warning is logged.
    """
    if metric not in MAP_METRICS:
        raise UnusableInputError(
            f"The map shows one of {', '.join(MAP_METRICS)}, not {metric!r}."
        )
    store = Store(spark, data_dir)

    def build_panel(
        title: str, builder: Callable[..., DataFrame], *table_names: str
    ) -> DataFrame:
        if missing := [name for name in table_names if not store.exists(name)]:
            log.warning(
                "The %s stays empty; not published: %s.", title, ", ".join(missing)
            )
            return create_empty_table(spark, schemas.PANELS)
        return builder(
            *(store.read(name, DASHBOARD_TABLES[name]) for name in table_names)
        )

    build_map = partial(panels.map_panel, category=category, metric=metric)
    build_trend = partial(panels.trend_panel, name=practice_name)
    return union_by_name(
        [
            build_panel("map", build_map, stages.FACTS, stages.BOUNDARIES),
            build_panel("gradient", panels.gradient_panel, stages.QUINTILE_RATES),
            build_panel("trend", build_trend, stages.FACTS, stages.PRACTICES),
            build_panel("scatter", panels.scatter_panel, stages.FACTS),
        ]
    )


def area_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three map metrics per area for each dashboard drug category."""
    return maps.area_metrics(
        Study(spark, data_dir).rates_with_air(*DASHBOARD_CATEGORIES)
    )


def area_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mapped area's value and colour class for every category and metric."""
    area_names = service_pages.parse_area_names(
        Study(spark, data_dir).downloads("boundary_pages")
    )
    return maps.build_map_layer(area_names, area_metrics(spark, data_dir))


def export_map_geojson(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    category: str = FOCUS_CATEGORY,
) -> DataFrame:
    """Export one category's area rates as GeoJSON features and read the export back."""
    study = Study(spark, data_dir)
    store = Store(spark, store_dir)
    rates = study.rates(
        category, practices=materialize_lookup(study.located_practices())
    )
    metrics = maps.area_metrics(rates, [category], ["items_per_1000"])
    boundaries = service_pages.parse_boundaries(study.downloads("boundary_pages"))
    exports.export_geojson(
        store, "map", maps.fill_area_metrics(boundaries, metrics, ["lsoa21cd"])
    )
    return exports.read_geojson(store, "map")


def deprivation_gradient(
    spark: SparkSession, data_dir: str, category: str = FOCUS_CATEGORY
) -> DataFrame:
    """Compare each quintile's rate with the least deprived quintile for the gradient chart."""
    rates = inequality.quintile_category_rates(Study(spark, data_dir).cohort(category))
    return inequality.gradient(materialize(rates))


def practice_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the explorer's practice names in order, each resolved to a single practice code."""
    practices = prescribing.build_practice_sizes(Study(spark, data_dir).rows, ["name"])
    return explorer.practice_directory(practices)


def practice_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly rates per drug category for every practice name in the explorer."""
    study = Study(spark, data_dir)
    practices = materialize_lookup(
        prescribing.build_practice_sizes(study.rows, ["name"])
    )
    return explorer.practice_trends(
        practices, study.rates(practices=practices.drop("name"))
    )


def scatter_points(
    spark: SparkSession, data_dir: str, category: str = FOCUS_CATEGORY
) -> DataFrame:
    """Return one labelled point of deprivation against rate per ranked practice and month."""
    cohort = Study(spark, data_dir).cohort(category, labels=["practice_name"])
    return explorer.scatter_points(cohort)


def quintile_trendlines(
    spark: SparkSession, data_dir: str, category: str = FOCUS_CATEGORY
) -> DataFrame:
    """Fit a linear regression of rate on deprivation rank to each quintile's scatter points."""
    points = scatter_points(spark, data_dir, category)
    return correlation.fit_trendlines(
        points, "imd19", "items_per_1000", ["quintile_label"]
    )

"""Compare job outputs with hand-calculated results for the ``tests.worked`` input tables."""

import numpy as np
import pytest

from tests.support import assert_rows_equal, to_sorted_tuples
from tests.worked import write_example_inputs

MOOD, LUNGS = "antidepressants", "respiratory"

# Only January has both pollutants, so the model is evaluated on January's rates. The first tree
# predicts 2 and the second adds 1 for ranks up to 200.
ERRORS = np.log1p([50, 40, 30, 20, 10]) - np.array([[2, 2, 2, 2, 2], [3, 3, 3, 2, 2]])

AREA_MEANS = {
    (MOOD, "N1"): (50.5, 100, 15),
    (MOOD, "N2"): (35, 200, 10),
    (MOOD, "N4"): (20, 400, 10),
    (MOOD, "N5"): (10, 500, 10),
    (MOOD, "N6"): (7, None, 10),
    (LUNGS, "N1"): (30, 100, 10),
    (LUNGS, "N2"): (16.67, 200, 16.67),
}

EXPECTED = {
    "quintile_rate_profile": [
        (1, 1, 50.5, 50, 51),
        (2, 2, 35, 30, 40),
        (3, 2, 7, 7, 7),
        (4, 1, 20, 20, 20),
        (5, 1, 10, 10, 10),
        (None, 0, 2, 2, 2),
    ],
    "quintile_distribution": [
        (1, 1, 0, 100, 100),
        (2, 2, 0, 200, 200),
        (3, 2, 2, None, None),
        (4, 1, 0, 400, 400),
        (5, 1, 0, 500, 500),
    ],
    "pollution_correlation": [(3, -1, 0, True)],
    "analysis_summary": [(7, 5, 50.5, 10, 5.05, -0.975, 0.0048, -1, 0, 0)],
    "all_regions_analysis": [
        ("QNC", 3, 3, 50.5, None, None, -0.866, 0.3333, 0),
        ("ZZZ", 3, 2, 20, 10, 2, -1, None, 0),
    ],
    "deprivation_gradient": [
        (1, "Q1", 50.5, 5.05),
        (2, "Q2", 35, 3.5),
        (4, "Q4", 20, 2),
        (5, "Q5", 10, 1),
    ],
    "area_metrics": [
        (category, metric, area, value)
        for (category, area), values in AREA_MEANS.items()
        for metric, value in zip(("items_per_1000", "imd19", "mean_no2"), values)
    ],
    "practice_directory": [
        ("Elm", 1, "C", 1),
        ("Fir", 2, "G", 1),
        ("Oak", 3, "A", 2),
        ("Yew", 4, "F", 1),
        ("ash", 5, "E", 1),
    ],
    "practice_trends": [
        ("Oak", "A", 2025, 1, MOOD, 50),
        ("Oak", "A", 2025, 2, MOOD, 51),
        ("Oak", "A", 2025, 1, LUNGS, 30),
        ("Oak", "A", 2025, 1, "other", 1969),
        ("Elm", "C", 2025, 1, MOOD, 30),
        ("Elm", "C", 2025, 2, LUNGS, 10),
        ("Elm", "C", 2025, 1, "other", 2060),
        ("ash", "E", 2025, 1, MOOD, 10),
        ("ash", "E", 2025, 1, "other", 2080),
        ("Yew", "F", 2025, 1, MOOD, 7),
        ("Yew", "F", 2025, 1, "other", 2093),
        ("Fir", "G", 2025, 1, MOOD, None),
    ],
    "scatter_points": [
        (2025, 1, "A", "Oak", 100, 50, "Q1"),
        (2025, 2, "A", "Oak", 100, 51, "Q1"),
        (2025, 1, "B", "Oak", 200, 40, "Q2"),
        (2025, 1, "C", "Elm", 200, 30, "Q2"),
        (2025, 1, "D", None, 400, 20, "Q4"),
        (2025, 1, "E", "ash", 500, 10, "Q5"),
        (None, None, "E", "ash", 500, 10, "Q5"),
    ],
    "match_quality": [
        ("crosswalk", 6, 4, 2),
        ("postcode", 7, 6, 1),
        ("rank", 7, 5, 2),
        ("facts", 20, 18, 2),
    ],
    "unmatched_keys": [
        ("area", "O9", "L2"),
        ("area", None, "L2"),
        ("postcode", "QZ9", "G"),
    ],
    "coverage_counts": [(21, 20, 7, 5, 2, 16, 5)],
    "pending_months": [("RX 2", "RX_2", 2, 7), ("RX 3", "RX_3", 0, 0)],
    "rank_coverage_by_authority": [("L1", 3, 0, 0), ("L2", 1, 1, 1), (None, 3, 1, 0)],
    "air_quality_provenance": [("NO2", 2025, 2, 0), ("PM25", 2025, 1, 0)],
    "boosting_error_curve": list(
        zip(
            (2, 7),
            (1, 2),
            np.sqrt((ERRORS**2).mean(axis=1)),
            np.abs(ERRORS).mean(axis=1),
        )
    ),
    "list_size_sensitivity": [
        (MOOD, 3, 5.05, 1.01, -1, -0.5, 0, 0, 0, 0.5),
        (LUNGS, 3, None, None, -0.866, -1, 0, 0, 0, 0.866),
        ("other", 3, 0.95, 0.19, 1, 0.5, 0, 0, 0, 0.5),
    ],
    "findings_provenance": [
        *(
            (load, *counts, False, None, None, None)
            for load in ("archive", "current")
            for counts in (
                ("deprivation_correlation", 7, 5, 2),
                ("inequality_ratio", 4, 2, 2),
                ("outliers", 6, 4, 2),
            )
        ),
        ("current", "pollution_correlation", 4, 3, 2, False, None, None, None),
        ("archive", "pollution_correlation", 3, 2, 2, True, None, None, None),
        ("current", "model", 5, 5, 1, False, "5-fold CV", None, None),
        ("archive", "model", 0, 0, 0, False, None, None, None),
    ],
}


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> str:
    return write_example_inputs(tmp_path_factory.mktemp("worked"))


@pytest.mark.parametrize("job", EXPECTED)
def test_job_output_matches_expected_rows(results, job):
    assert_rows_equal(results[job].result(), EXPECTED[job])


@pytest.mark.parametrize("job", ["rates_per_registered_patient"])
def test_rates_use_latest_valid_patient_count(results, job):
    rows = to_sorted_tuples(results[job].result().drop("year"))
    assert len(rows) == 20 and (2, "B", LUNGS, 20, 5, 0, None) in rows
    assert [(*row[:2], *row[4:]) for row in rows if row[2] == MOOD] == [
        (1, "A", 2, 500, 100),
        (1, "B", 4, 2000, 20),
        (1, "C", None, 6500, 4.62),
        (1, "D", None, 6500, 3.08),
        (1, "E", 8, 100, 100),
        (1, "F", None, 6500, 1.08),
        (1, "G", None, 6500, None),
        (1, None, None, 6500, 2),
        (2, "A", 2, 500, 102),
        (None, "E", None, 6500, 1.54),
    ]


@pytest.mark.parametrize("job", ["build_proxy_facts"])
def test_proxy_facts_share_area_attributes_and_round_median_half_to_even(results, job):
    facts = results[job].result()
    area_attributes = facts.select(
        ["imd_quintile", "median_imd19", "lsoa21cd", "month", "mean_no2"]
    )
    monthly_no2 = [(1, 10), (2, 20), (None, None)]
    assert set(to_sorted_tuples(area_attributes)) == {
        (2, 400, "N1", *reading) for reading in monthly_no2
    }
    assert facts.num_rows == 20 and facts["items"].to_pandas().sum() == 6 * 2100 + 13


@pytest.mark.parametrize("job", ["table_inventory"])
def test_table_inventory_counts_include_duplicate_rows(results, job):
    rows = to_sorted_tuples(results[job].result())
    assert ("postcode_directory", 6, 2, "pcds,lsoa21cd") in rows
    assert [row[1:3] for row in rows] == [(1, 5), (5, 2), (6, 6), (6, 2), (21, 21)]

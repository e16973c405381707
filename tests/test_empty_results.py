"""Tests for job output when every input table is empty."""

import pytest

from tests.support import assert_rows_equal, write_inputs

EXPECTED = {
    "analysis_summary": [(0, 0, *[None] * 7, 0)],
    "pollution_correlation": [(0, None, None, None)],
    "coverage_counts": [(0,) * 7],
    "match_quality": [
        (stage, 0, 0, 0) for stage in ("crosswalk", "postcode", "rank", "facts")
    ],
} | dict.fromkeys(
    (
        "quintile_rate_profile",
        "quintile_distribution",
        "all_regions_analysis",
        "build_proxy_facts",
        "area_metrics",
        "deprivation_gradient",
        "practice_directory",
        "practice_trends",
        "scatter_points",
        "unmatched_keys",
        "pending_months",
        "boosting_error_curve",
        "rank_coverage_by_authority",
        "air_quality_provenance",
        "list_size_sensitivity",
    ),
    (),
)


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("job", EXPECTED)
def test_job_handles_empty_inputs(results, job):
    assert_rows_equal(results[job].result(), EXPECTED[job])

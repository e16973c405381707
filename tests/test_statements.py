"""Check that each job with a DuckDB reference query returns the same rows on dirty input."""

import pytest

from rxgradient import statements
from rxgradient.cli import discover_jobs
from rxgradient.model.training import Boosting
from tests.support import assert_table_equal, run_named_query
from tests.untidy import write_dirty_inputs


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> str:
    return write_dirty_inputs(tmp_path_factory.mktemp("untidy"))


@pytest.fixture(scope="module")
def options() -> dict[str, dict]:
    """Use a small model: it does not affect the full run's rows, and accuracy is tested elsewhere."""
    return {"regional_full_run": {"settings": Boosting(trees=5)}}


@pytest.mark.parametrize(
    "job", [name for name in discover_jobs() if name in statements.names()]
)
def test_job_matches_reference_query(results, inputs, job):
    expected = run_named_query(inputs, job)
    assert expected.num_rows > 0
    assert_table_equal(results[job].result(), expected)

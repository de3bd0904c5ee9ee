"""Each job with reference SQL returns the same rows as that SQL on DuckDB."""

from __future__ import annotations

import pytest

from eventlake import oracles, runs
from tests.conftest import assert_same_rows, sample_dir

ORDERED = {"event_distribution", "hourly_activity", "top_repos_page", "top_contributors_page",
           "event_distribution_report", "hourly_activity_report"}


@pytest.mark.parametrize("name", sorted(oracles.ORACLE_SQL))
@pytest.mark.parametrize("scale", ["sf0.01"])
def test_job_matches_reference_sql(spark, name, scale):
    folder = sample_dir(scale)
    df = getattr(runs, name)(spark, folder)
    assert_same_rows(df, oracles.ORACLE_SQL[name], folder, ordered=name in ORDERED)

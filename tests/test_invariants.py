"""Laws the gold tables keep on the sample data, and independence from partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventlake import runs
from eventlake.operators import gold as G
from eventlake.operators import reports as R
from tests.conftest import sample_dir

FOLDER = sample_dir("sf0.01")


def test_tables_sum_to_silver_rows(spark):
    silver = runs.silver(spark, FOLDER)
    n = silver.count()
    assert G.event_distribution(silver).agg(F.sum("count")).first()[0] == n
    assert G.hourly_activity(silver).agg(F.sum("total_events")).first()[0] == n
    assert G.org_summary(silver).agg(F.sum("total_events")).first()[0] == n
    assert R.category_totals(silver).agg(F.sum("count")).first()[0] == n


def test_per_repo_and_per_actor_laws(spark):
    silver = runs.silver(spark, FOLDER)
    top = G.top_repos(silver)
    assert top.where(F.col("push_count") + F.col("star_count") + F.col("fork_count") + F.col("pr_count")
                     > F.col("total_events")).count() == 0
    assert top.where(F.col("unique_contributors") > F.col("total_events")).count() == 0
    actors = G.top_contributors(silver)
    for c in ("push_count", "org_events", "unique_repos"):
        assert actors.where(F.col(c) > F.col("total_events")).count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    silver = runs.silver(spark, FOLDER)
    shuffled = silver.repartition(13, "id")
    for build in (G.top_repos, G.top_contributors, G.event_distribution, G.hourly_activity):
        assert [tuple(r) for r in build(silver).collect()] == [tuple(r) for r in build(shuffled).collect()]

"""Physical plans: filters reach the scan, partitions are pruned, no accidental products or Python."""

import contextlib
import io

import pytest

from hearth.plans import catalog, events, reports, workbench


def plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_filters_are_pushed_to_the_scan(spark, sf001):
    p = plan(workbench.failed_query_filter(spark, sf001))
    assert "PushedFilters: [IsNotNull(submitted_at), GreaterThanOrEqual(submitted_at" in p
    p = plan(workbench.workbench_preview_query(spark, sf001))
    assert "EqualTo(database_name,analytics)" in p and "TakeOrderedAndProject" in p


def test_column_pruning_reads_only_needed_columns(spark, sf001):
    p = plan(events.topic_partition_offsets(spark, sf001))
    read = [line for line in p.splitlines() if line.startswith("ReadSchema")]
    assert read and all("value" not in line and "key" not in line for line in read)


def test_partitioned_prefix_is_pruned(spark, sf001):
    p = plan(events.object_prefix_scan(spark, sf001))
    assert "PartitionFilters: [" in p and "event_date" in p.split("PartitionFilters: [", 1)[1].split("]", 1)[0]


@pytest.mark.parametrize(
    "job",
    [
        events.hourly_event_metrics,
        events.account_running_amount,
        events.account_spend_rank,
        workbench.query_gap_previous,
        workbench.query_latency_statistics,
        catalog.catalog_load_changes,
        catalog.asset_bookmark_counts,
        reports.report_sla_misses,
    ],
)
def test_no_products_or_python_in_relational_jobs(spark, sf001, job):
    p = plan(job(spark, sf001))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in p, node

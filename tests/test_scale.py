"""Scalability tests: pruned scans, few shuffles, and no task that reads all rows of a hot key.

The skew tests run queries in a separate Spark session that simulates a large workload: only the
country lookup tables are broadcast, and the skewed-partition threshold and target file size are
scaled down to match the test data. The event log provides the shuffle records read by each task.
"""

import json
import os
import re
import sys
from collections import defaultdict
from concurrent.futures import ProcessPoolExecutor
from datetime import timedelta
from multiprocessing import get_context
from pathlib import Path
from random import Random
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr

from lakeproducts import catalog, schemas
from lakeproducts.operators.history import current_rows, merge_current_rows
from lakeproducts.plans import emissions, quality, snapshot
from lakeproducts.queries.context import QueryContext
from lakeproducts.queries.index import find_queries
from lakeproducts.session import build_session
from lakeproducts.storage.scratch import materialize
from tests import datasets, rows
from tests.comparing import get_physical_plan

ROW_COUNT = 24_000
FILE_COUNT = 8

KEYED_QUERIES = """
    snapshot_load snapshot_changes snapshot_reconciliation apply_deletions returned_works
    feed_catch_up latest_work_versions feed_stream_versions works_by_country_year topic_trends
    late_indexed_works citation_quantiles approx_institutions collaboration_groups
    release_load release_diff release_faults release_landing_counts air_release_revisions
    chemical_sector_by_country_year reporting_coverage emissions_restatement release_outliers
    history_overlaps history_violations facility_turnover
    run_watch run_outcomes_stream failure_streaks product_freshness freshness_breaches
""".split()

LARGE_SCALE_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.shuffle.compress": "false",
}


def make_skewed_rows(index: int) -> dict[str, dict]:
    """Build one row per table. In the skewed tables, every third row shares the same hot key."""
    rng, is_hot_key = Random(index), index % 3 == 0
    key = "hot" if is_hot_key else f"key {index}"
    timestamp = datasets.NOW - timedelta(seconds=index)
    status = rng.choice(["FAILED"] if is_hot_key else ["FAILED", "SUCCEEDED"])
    country = rng.choice(rows.COUNTRIES[:1] if is_hot_key else rows.COUNTRIES)[
        "country_name"
    ]
    kilograms = rng.lognormvariate(0, 3)
    institutions = [key, f"unit {index}"]
    return {
        "works": rows.work(
            f"key {index}", institution_ids=institutions, created_date=timestamp
        ),
        "snapshot_works": rows.snapshot_row(key, updated_date=timestamp),
        "feed_records": rows.feed_record(key, updated_date=timestamp.isoformat()),
        "deleted_works": {"work_id": key, "deleted_date": "2026-08-01"},
        "release_rows": rows.raw_register_row(17, key),
        "air_releases": rows.value(key, kilograms, country_name=country),
        "job_runs": rows.run(index, key, timestamp, status),
        "watched_jobs": {"job_name": f"key {index}", "limit_hours": 26},
        "data_products": {"product_name": f"key {index}", "freshness_sla_hours": 1},
        "table_commits": {
            "commit_id": index,
            "table_name": key,
            "committed_at": timestamp,
        },
    }


def write_skewed_dataset(folder: Path) -> str:
    tables = defaultdict(list, reporting_countries=rows.COUNTRIES, reporting_exits=[])
    for index in range(ROW_COUNT):
        for name, row in make_skewed_rows(index).items():
            tables[name].append(row)
    tables["air_releases"] += [rows.value("hot", start=14, end=15)] * (ROW_COUNT // 3)
    tables["air_releases"].append(rows.value("hot", start=15, end=16))
    tables["snapshot_works"].append(rows.snapshot_row("key 1", subfield="other"))
    tables["release_rows"] += [
        rows.raw_register_row(15, "in conflict", kilograms) for kilograms in "12"
    ]
    for name, records in tables.items():
        for part in range(FILE_COUNT):
            path = folder / f"{name}.parquet" / f"{part}.parquet"
            rows.write(path, datasets.SCHEMAS[name], records[part::FILE_COUNT])
    return str(folder)


def run_with_event_log(folder: Path) -> Path:
    (folder / "events").mkdir()
    extra_conf = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(folder / "events"),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.scheduler.listenerbus.eventqueue.capacity": "200000",
        "spark.checkpoint.dir": str(folder / "shared"),
    }
    data_dir = write_skewed_dataset(folder / "data")
    with (
        patch("lakeproducts.storage.table.TARGET_FILE_BYTES", 2**12),
        build_session(
            f"local[{FILE_COUNT}]", LARGE_SCALE_SETTINGS | extra_conf
        ) as spark,
    ):
        for name in KEYED_QUERIES:
            spark.sparkContext.setLocalProperty("query.name", name)
            find_queries()[name](spark, data_dir).write.format("noop").mode(
                "append"
            ).save()
    return next((folder / "events").glob("local-*"))


def run_in_new_process(func, *args):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        return pool.submit(func, *args).result()


@pytest.fixture(scope="module")
def events(tmp_path_factory):
    log_path = run_in_new_process(run_with_event_log, tmp_path_factory.mktemp("hot"))
    return [json.loads(line) for line in log_path.read_bytes().splitlines()]


@pytest.fixture(scope="module")
def rows_read_by_tasks(events):
    query_by_stage = {}
    shuffle_reads_by_query = defaultdict(list)
    for event in events:
        if event["Event"] == "SparkListenerStageSubmitted":
            query_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"][
                "query.name"
            ]
        elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            records_read = event["Task Metrics"]["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            shuffle_reads_by_query[query_by_stage[event["Stage ID"]]].append(
                records_read
            )
    return shuffle_reads_by_query


@pytest.mark.parametrize("name", KEYED_QUERIES)
def test_each_task_reads_less_than_half_of_hot_key_rows(rows_read_by_tasks, name):
    assert 0 < max(rows_read_by_tasks[name]) < ROW_COUNT / 3 / 2


def test_plans_avoid_cross_joins_nested_loops_and_python_udfs(events):
    plans = "\n".join(event.get("physicalPlanDescription", "") for event in events)
    assert "SortMergeJoin" in plans
    assert not re.findall("CartesianProduct|NestedLoopJoin|EvalPython", plans)


def stash_with_failing_tasks() -> tuple[int, int, int]:
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    with build_session("local[2, 2]") as spark:
        source_df = spark.range(100_000).mapInArrow(fail_on_first_attempt, "id bigint")
        materialized = materialize(source_df, even=expr("count_if(id % 2 = 0)"))
        return (
            materialized.row_count,
            materialized.measures["even"],
            materialized.rows.count(),
        )


def test_retried_task_output_is_written_and_counted_once():
    assert run_in_new_process(stash_with_failing_tasks) == (100_000, 50_000, 100_000)


def count_plan_nodes(node_name: str, df) -> int:
    return len(
        re.findall(rf"^\(\d+\) {node_name}\b", get_physical_plan(df), re.MULTILINE)
    )


def test_product_uses_column_pruning_and_predicate_pushdown(spark, small_data):
    product_df = QueryContext(spark, small_data).by_country_year
    assert "LessThanOrEqual(publication_year,2026)" in get_physical_plan(product_df)
    assert not re.findall("title|institution_ids|topic", get_physical_plan(product_df))
    assert count_plan_nodes("Exchange", product_df) == 1


def test_country_lookup_uses_broadcast_join_without_shuffle(spark, small_data):
    current_df = QueryContext(spark, small_data).current_releases
    assert (
        count_plan_nodes("BroadcastHashJoin", current_df),
        count_plan_nodes("Exchange", current_df),
    ) == (1, 0)


def test_snapshot_merge_shuffles_each_side_once(spark, small_data):
    ctx = QueryContext(spark, small_data)
    deletions_df = snapshot.get_deletions_since(
        ctx.table("deleted_works"), ctx.state.watermark
    )
    works_df = ctx.works.drop("loaded_at")
    merged_df = snapshot.merge_snapshot(
        works_df, ctx.table("snapshot_works"), deletions_df
    )
    assert count_plan_nodes("Exchange", merged_df) == 2
    assert len(re.findall("ReadSchema.*authorships", get_physical_plan(merged_df))) == 1


def test_release_merge_uses_one_shuffle(spark, small_data):
    history_df = QueryContext(spark, small_data).history.drop("loaded_at")
    release_df = history_df.select(schemas.RELEASE.names)
    merged_df = merge_current_rows(
        current_rows(history_df), release_df, schemas.RELEASE_KEY, 17
    )
    assert (
        count_plan_nodes("Scan parquet", merged_df),
        count_plan_nodes("Exchange", merged_df),
    ) == (2, 1)


def test_revisions_use_one_join_and_prune_rows_without_predecessor(spark, small_data):
    revisions_df = emissions.air_release_revisions(
        QueryContext(spark, small_data).history
    )
    assert (
        count_plan_nodes("Scan parquet", revisions_df),
        count_plan_nodes("Exchange", revisions_df),
    ) == (2, 2)
    assert "In(valid_from_version" in get_physical_plan(revisions_df)


def test_build_audits_share_table_scans(spark, small_data, frame):
    products = {product: frame(product.contract.schema) for product in catalog.MODELS}
    audits = quality.build_all_audits(QueryContext(spark, small_data).tables, products)
    plans = "".join(get_physical_plan(audit.violations) for audit in audits)
    assert (plans.count("/works.parquet"), plans.count("/air_releases.parquet")) == (
        3,
        2,
    )

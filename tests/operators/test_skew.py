"""Tests that salted joins and prefix sums match plain Spark results and spread hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    input_file_name,
    lit,
    spark_partition_id,
    zeroifnull,
)

from lakeproducts.operators.history import VALID_FROM, VALID_TO, get_revisions
from lakeproducts.operators.prefix_sums import with_prefix_sums
from lakeproducts.operators.skew import build_skew_aware_lookup, hot_keys, salted_join
from lakeproducts.storage.files import Location
from lakeproducts.storage.history import HistoryTable
from tests.comparing import assert_same_rows


@pytest.fixture
def rows(spark, settings):
    """Return a skewed DataFrame: a third of the keys are 0, a few are null and the rest are unique."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 != 1 THEN id END AS key"
    return spark.range(9000).selectExpr("id", key_expr)


def get_max_rows_per_task(df):
    hot_key_df = df.withColumn("task", spark_partition_id()).filter("key = 0")
    return hot_key_df.groupBy("task").count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    lookup_df = spark.range(100).selectExpr("id div 2 AS key", "id AS found")
    assert_same_rows(
        salted_join(rows, lookup_df, ["key"], how), rows.join(lookup_df, "key", how)
    )


def test_hot_key_is_distributed_across_tasks(rows):
    lookup = build_skew_aware_lookup(rows.groupBy("key").count(), ["key"], "count")
    assert lookup.hot == hot_keys(rows, ["key"])
    assert list(lookup.hot.values()) == [3000]
    assert get_max_rows_per_task(lookup.joined_to(rows)) < 1500


def test_duplicate_rows_are_distributed_across_tasks(spark, rows):
    duplicates_df = rows.repartition(32, "id").select("key")
    joined_df = salted_join(duplicates_df, spark.range(1).toDF("key"), ["key"])
    assert joined_df.count() == 3000
    assert get_max_rows_per_task(joined_df) < 1500


@pytest.mark.parametrize(
    ("successors", "change_type"), [(0, "withdrawn"), (1, "revised")]
)
def test_revisions_distribute_closed_rows_of_hot_key_across_tasks(
    spark, rows, successors, change_type
):
    closed_df = rows.withColumns({VALID_FROM: lit(1), VALID_TO: lit(2)})
    history_df = closed_df.union(
        spark.range(successors).selectExpr("id", "id AS key", "2", "NULL")
    )
    revisions_df = get_revisions(history_df, ["key"], "id")
    assert revisions_df.filter("key = 0").groupBy("change_type").count().collect() == [
        (change_type, 3000)
    ]
    assert get_max_rows_per_task(revisions_df) < 1500


def test_release_distributes_current_rows_of_hot_key_across_files(
    spark, rows, tmp_path
):
    non_null_df = rows.dropna().select("key", "id")
    current_df = non_null_df.withColumns(
        {VALID_FROM: lit(1), VALID_TO: lit(None).cast("int")}
    )
    table = HistoryTable(Location(spark, str(tmp_path)), current_df.schema, ["key"])
    table.replace(current_df)

    change_counts = table.apply(non_null_df.filter("key != 0"), 2)
    assert (change_counts["closed"], change_counts["opened"], table.read().count()) == (
        3000,
        0,
        current_df.count(),
    )
    rows_per_file_df = table.read().filter("key = 0").groupBy(input_file_name()).count()
    assert rows_per_file_df.agg(F.max("count")).first()[0] < 1500


@pytest.mark.parametrize("within", [[], ["key"]])
def test_prefix_sums_match_window_function(rows, within):
    window = (
        Window.partitionBy(*within)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    result_df = with_prefix_sums(rows, ["id"], within, before=col("id"))
    assert_same_rows(
        result_df, rows.withColumn("before", zeroifnull(F.sum("id").over(window)))
    )

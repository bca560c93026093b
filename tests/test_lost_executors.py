"""Results are unchanged when shuffle output is lost and recomputed."""

import pytest
from pyspark.sql.functions import lit

from lakeproducts.operators.prefix_sums import with_prefix_sums
from lakeproducts.operators.skew import salted_join
from lakeproducts.queries.index import find_queries
from tests.comparing import collect_sorted_tuples
from tests.losing import assert_recovers_from_shuffle_loss, losing_shuffle_output


def test_shuffle_loss_triggers_recomputation(spark):
    partition_reads = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        partition_reads.add(1)
        return batches

    source_df = spark.range(100_000, numPartitions=4).mapInArrow(count_reads, "id long")
    with losing_shuffle_output(spark):
        shuffled_df = source_df.repartition(8, "id").mapInArrow(
            lambda batches: batches, "id long"
        )
        assert shuffled_df.toArrow().num_rows == 100_000
        spark.range(8).mapInArrow(lambda batches: batches, "id long").collect()
        assert shuffled_df.toArrow().num_rows == 100_000
    assert partition_reads.value > 4


@pytest.mark.parametrize(
    "name",
    [
        "snapshot_load",
        "daily_feed_load",
        "release_load",
        "products_build",
        "collaboration_groups",
    ],
)
def test_query_recovers_from_shuffle_loss(spark, small_data, name):
    assert_recovers_from_shuffle_loss(
        spark, lambda: find_queries()[name](spark, small_data)
    )


def test_salted_join_matches_each_duplicate_row_exactly_once(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    duplicates_df = spark.range(30_000).repartition(8).selectExpr("id % 3 AS key")
    with losing_shuffle_output(spark):
        joined_df = salted_join(duplicates_df, spark.range(2).toDF("key"), ["key"])
        assert collect_sorted_tuples(joined_df.groupBy("key").count()) == [
            (0, 10_000),
            (1, 10_000),
        ]


def test_prefix_sums_assign_unique_positions_to_tied_rows(spark):
    tied_df = spark.range(30_000).repartition(8).selectExpr("id % 3 AS key")
    with losing_shuffle_output(spark):
        indexed_df = with_prefix_sums(tied_df, ["key"], place=lit(1))
        assert collect_sorted_tuples(indexed_df) == [
            (index // 10_000, index) for index in range(30_000)
        ]

"""Flatten the publisher's nested work records. Shared by the snapshot and feed loads."""

from pyspark.sql import DataFrame

from lakeproducts.functions.arrays import concatenated

# Values of the `source` column, which records the load that wrote each row.
SOURCE_SNAPSHOT = "snapshot"
SOURCE_FEED = "api"


def with_flat_fields(records: DataFrame) -> DataFrame:
    """Add top-level topic, SDG and open-access columns, and a flattened `institutions` array."""
    return records.selectExpr(
        "*",
        "primary_topic.id AS topic_id",
        "primary_topic.display_name AS topic_name",
        "double(primary_topic.score) AS topic_score",
        "sustainable_development_goals.id AS sdg_ids",
        "open_access.is_oa",
        "open_access.oa_status",
    ).withColumn("institutions", concatenated("authorships.institutions"))

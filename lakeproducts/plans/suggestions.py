"""Predict missing classifications and cluster facilities, without modifying stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
)

from lakeproducts.functions.flags import is_true
from lakeproducts.operators.classify import predict_labels
from lakeproducts.operators.cluster import cluster_sets
from lakeproducts.operators.history import current_rows
from lakeproducts.storage.scratch import materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def suggest_topics(works: DataFrame, last_training_year: int = 2023) -> DataFrame:
    """Predict a topic from title tokens for works outside the training set.

    These are recent works, whose known topics can be used to evaluate the predictions, and works
    without a topic or year.
    """
    features_df = works.filter("title IS NOT NULL").select(
        "id",
        col("topic_id").alias("label"),
        regexp_extract_all(lower("title"), lit(_WORD_PATTERN), 0).alias("tokens"),
        "publication_year",
    )
    is_training = isnotnull("label") & (col("publication_year") <= last_training_year)
    predictions_df = predict_labels(
        features_df.filter(is_training), features_df.filter(~is_true(is_training))
    )
    return predictions_df.selectExpr(
        "id",
        "label AS known_topic_id",
        "suggestion AS suggested_topic_id",
        "confidence",
    )


def build_facility_profiles(history: DataFrame) -> DataFrame:
    """Return each current facility's sorted `pollutants`, `sector_code` and `first_year`.

    The set collected per facility is bounded by the register's list of pollutants.
    """
    return (
        current_rows(history)
        .groupBy("facility_id")
        .agg(
            sort_array(collect_set("pollutant")).alias("pollutants"),
            F.max("sector_code").alias("sector_code"),
            F.min("reporting_year").alias("first_year"),
        )
    )


def suggest_sectors(history: DataFrame, training_cutoff_year: int = 2015) -> DataFrame:
    """Predict a sector from reported pollutants for newer or unlabelled facilities."""
    features_df = materialize(build_facility_profiles(history)).rows.withColumnsRenamed(
        {"pollutants": "tokens", "sector_code": "label"}
    )
    is_training = isnotnull("label") & (col("first_year") < training_cutoff_year)
    predictions_df = predict_labels(
        features_df.filter(is_training), features_df.filter(~is_training)
    )
    return predictions_df.selectExpr(
        "facility_id",
        "label AS known_sector_code",
        "suggestion AS suggested_sector_code",
        "confidence",
    )


def cluster_facility_profiles(
    history: DataFrame, num_clusters: int = 8, seed: int = 42
) -> DataFrame:
    """Cluster facilities by reported pollutants to form peer groups for comparison."""
    profiles_df = build_facility_profiles(history).select("facility_id", "pollutants")
    return cluster_sets(profiles_df, "pollutants", num_clusters, seed).selectExpr(
        "facility_id",
        "size(pollutants) AS pollutants",
        "cluster",
        "cluster_size",
        "distance",
    )

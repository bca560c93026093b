"""Supplementary analyses: product exclusions, collaboration, estimates and suggestions."""

from pyspark.sql import DataFrame, SparkSession

from lakeproducts.plans import (
    collaboration,
    emissions_insights,
    research_insights,
    suggestions,
)
from lakeproducts.queries.context import QueryContext


def counting_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly counts for each filter stage from stored works to countable works."""
    data = QueryContext(spark, data_dir)
    return research_insights.compute_counting_funnel(data.works, data.state.today)


def late_indexed_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts of works indexed too late for the feed's lookback window."""
    return research_insights.late_indexed_works(QueryContext(spark, data_dir).works)


def sdg_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count works per Sustainable Development Goal (SDG) and year."""
    return research_insights.compute_sdg_trends(QueryContext(spark, data_dir).countable)


def citation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate citation quantiles per year and open access status."""
    return research_insights.citation_quantiles(QueryContext(spark, data_dir).countable)


def approx_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct institution counts per topic, by year and across all years."""
    return research_insights.estimate_institutions_by_topic(
        QueryContext(spark, data_dir).countable
    )


def approx_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct facility counts by country and year, with subtotals."""
    return emissions_insights.estimate_facility_counts(
        QueryContext(spark, data_dir).history
    )


def facility_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facilities that start, resume or stop reporting, per country and year."""
    return emissions_insights.facility_turnover(QueryContext(spark, data_dir).history)


def country_collaboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-authored works per country pair and year."""
    return collaboration.compute_country_collaboration(
        QueryContext(spark, data_dir).countable
    )


def country_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's centrality in the international co-authorship graph."""
    return collaboration.compute_country_centrality(
        QueryContext(spark, data_dir).countable
    )


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the institution co-authorship graph."""
    return collaboration.collaboration_groups(QueryContext(spark, data_dir).countable)


def topic_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a topic based on the title for recent works and works with no topic."""
    return suggestions.suggest_topics(QueryContext(spark, data_dir).works)


def sector_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a sector based on pollutants for newer facilities and those with no sector."""
    return suggestions.suggest_sectors(QueryContext(spark, data_dir).history)


def facility_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster facilities by their reported pollutant profile."""
    return suggestions.cluster_facility_profiles(QueryContext(spark, data_dir).history)

"""Co-authorship analysis: country pairs, country centrality and institution networks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, sort_array

from lakeproducts.functions.arrays import distinct_filled
from lakeproducts.operators.components import connected_components
from lakeproducts.operators.pagerank import compute_weighted_pagerank
from lakeproducts.operators.skew import build_skew_aware_lookup
from lakeproducts.plans.research import product_year
from lakeproducts.storage.scratch import materialize


def compute_country_collaboration(countable_works: DataFrame) -> DataFrame:
    """Count works per country pair and year, using both full and fractional counting."""
    return (
        _explode_country_pairs(countable_works, "publication_year")
        .groupBy("country_a", "country_b", product_year())
        .agg(
            expr("sum(works) AS works"), expr("sum(works / pairs) AS fractional_works")
        )
    )


def compute_country_centrality(countable_works: DataFrame) -> DataFrame:
    """Compute each country's PageRank, weighting edges by the number of co-authored works."""
    weighted_edges = (
        _explode_country_pairs(countable_works)
        .groupBy(col("country_a").alias("a"), col("country_b").alias("b"))
        .agg(F.sum("works").alias("weight"))
    )
    return compute_weighted_pagerank(weighted_edges).selectExpr(
        "vertex AS country_code", "degree AS partners", "strength", "score"
    )


def collaboration_groups(countable_works: DataFrame) -> DataFrame:
    """Assign each institution to its connected component in the co-authorship graph.

    Each work links its institutions to the one with the smallest ID, its anchor. This gives the
    same connectivity as all pairs with one edge per institution, and counts the work in exactly
    one group.
    """
    edges = materialize(
        countable_works.select(distinct_filled("institution_ids").alias("institutions"))
        .selectExpr("array_min(institutions) AS anchor", "institutions")
        .selectExpr("anchor", "explode(institutions) AS vertex")
        .groupBy("anchor", "vertex")
        .agg(expr("count_if(anchor = vertex) AS anchored_works"))
    ).rows
    component_labels = connected_components(
        edges.filter("anchor != vertex").selectExpr("anchor AS a", "vertex AS b")
    )
    members = materialize(
        edges.groupBy("vertex")
        .agg(F.sum("anchored_works").alias("anchored_works"))
        .join(component_labels, "vertex", "left")
        .withColumn("component", coalesce("component", "vertex"))
    ).rows
    group_stats = members.groupBy("component").agg(
        F.min("vertex").alias("group_id"),
        count("*").alias("group_size"),
        F.sum("anchored_works").alias("group_works"),
    )
    members_with_stats = build_skew_aware_lookup(
        group_stats, ["component"], "group_size"
    ).joined_to(members)
    return members_with_stats.selectExpr(
        "vertex AS institution_id", "group_id", "group_size", "group_works"
    )


def _explode_country_pairs(countable_works: DataFrame, *group_cols: str) -> DataFrame:
    """Explode each distinct country set into pairs, with the set's `works` and `pairs` counts.

    Works are pre-aggregated, so a set is exploded once however many works share it. The number of
    pairs is bounded by the number of countries, and they are partially aggregated map-side.
    """
    countries = sort_array(distinct_filled("country_codes")).alias("countries")
    return (
        countable_works.filter("size(country_codes) > 1")
        .groupBy(countries, *group_cols)
        .agg(count("*").alias("works"))
        .selectExpr(
            "*", "size(countries) AS n", "posexplode(countries) AS (nth, country_a)"
        )
        .selectExpr(
            "country_a",
            "explode(slice(countries, nth + 2, n)) AS country_b",
            *group_cols,
            "works",
            "n * (n - 1L) / 2 AS pairs",
        )
    )

"""Analytical views of the register: restatements, likely unit errors and facility turnover."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    lit,
    struct,
    when,
)

from lakeproducts.functions.sketches import distinct_estimate, distinct_sketch
from lakeproducts.operators.history import (
    REVISED,
    WITHDRAWN,
    current_rows,
    is_valid_in,
    versions,
)
from lakeproducts.operators.medians import compute_exact_medians
from lakeproducts.operators.skew import build_skew_aware_lookup, salted_join
from lakeproducts.plans.emissions import CHEMICAL_SECTOR, CO2, kg_to_tonnes
from lakeproducts.storage.scratch import materialize

# Mixing up grams, kilograms and tonnes changes a value by a factor of 1000; real changes rarely
# reach a factor of 100. A series shorter than MIN_SERIES_ROWS has no reliable median.
OUTLIER_FACTOR = 100
MIN_SERIES_ROWS = 5


def emissions_restatement(history: DataFrame) -> DataFrame:
    """Return yearly chemical industry CO2 as of each version, with the previous version's total."""
    valid_versions = F.filter("versions", lambda version: is_valid_in(version))
    totals = (
        history.filter(
            (col("sector_code") == CHEMICAL_SECTOR) & (col("pollutant") == CO2)
        )
        .withColumn("versions", versions(history))
        .withColumn("version", explode(valid_versions))
        .withColumn(
            "previous_version", expr("array_max(filter(versions, v -> v < version))")
        )
        .groupBy("version", "previous_version", "reporting_year")
        .agg(
            count_distinct("facility_id").alias("facilities"),
            F.sum(kg_to_tonnes("releases_kg")).alias("co2_tonnes"),
        )
    )
    previous_total = lag(struct("version", "co2_tonnes")).over(
        Window.partitionBy("reporting_year").orderBy("version")
    )
    return totals.withColumn("last_stated", previous_total).selectExpr(
        "version",
        "reporting_year",
        "facilities",
        "co2_tonnes",
        "previous_version",
        "if(last_stated.version = previous_version, last_stated.co2_tonnes, NULL)"
        " AS previous_co2_tonnes",
    )


def summarize_revisions(revisions: DataFrame) -> DataFrame:
    """Count revisions by type and sum the tonnes added and removed, per version and pollutant.

    A revision with an unchanged amount, such as a sector change, counts as `reclassified`. An
    amount that becomes confidential is `withheld`, and one that becomes public is `disclosed`.
    Their deltas are unknown, so only restatements and withdrawals of known amounts are summed.
    """
    before = kg_to_tonnes("previous_releases_kg")
    after = kg_to_tonnes("revised_releases_kg")
    is_revised, is_withdrawn = (
        col("change_type") == kind for kind in (REVISED, WITHDRAWN)
    )
    delta_tonnes = when(is_withdrawn, -before).otherwise(after - before)
    return revisions.groupBy("revised_in_version", "pollutant").agg(
        count_if(is_revised & (before != after)).alias("restated"),
        count_if(is_revised & before.eqNullSafe(after)).alias("reclassified"),
        count_if(is_revised & before.isNotNull() & after.isNull()).alias("withheld"),
        count_if(is_revised & before.isNull() & after.isNotNull()).alias("disclosed"),
        count_if(is_withdrawn).alias("withdrawn"),
        F.sum(greatest(delta_tonnes, lit(0))).alias("tonnes_added"),
        F.sum(greatest(-delta_tonnes, lit(0))).alias("tonnes_removed"),
    )


def release_outliers(
    history: DataFrame, factor: float = OUTLIER_FACTOR, min_rows: int = MIN_SERIES_ROWS
) -> DataFrame:
    """Find current values over `factor` times above or below their facility-pollutant median.

    The median lies between a series' min and max, so an outlier requires a max/min ratio of at
    least `factor`. A cheap aggregate finds those few series, and medians are computed only for them.
    """
    series_key = ["facility_id", "pollutant"]
    positive_releases = current_rows(history).filter("releases_kg > 0")
    series_stats = positive_releases.groupBy(*series_key).agg(
        expr("count(*) AS series_rows"),
        expr("max(releases_kg) / min(releases_kg) AS span"),
    )
    is_candidate = (col("series_rows") >= min_rows) & (col("span") >= factor)
    lookup = build_skew_aware_lookup(
        series_stats, series_key, "series_rows", wanted=is_candidate
    )
    candidates = materialize(
        lookup.joined_to(
            positive_releases.select(*series_key, "reporting_year", "releases_kg")
        )
    )
    medians = materialize(
        compute_exact_medians(candidates.rows, series_key, "releases_kg")
    )
    ratio = col("releases_kg") / col("median")
    return (
        salted_join(candidates.rows, medians.join_side(), series_key, hot=lookup.hot)
        .select(
            *series_key,
            "reporting_year",
            "releases_kg",
            col("median").alias("median_kg"),
            ratio.alias("ratio"),
            when(ratio > factor, "high")
            .when(ratio < 1 / factor, "low")
            .alias("direction"),
            "series_rows",
        )
        .filter("direction IS NOT NULL")
    )


def facility_turnover(history: DataFrame) -> DataFrame:
    """Count total, new, returning and exiting facilities per country and year.

    Facilities report only above a threshold, so turnover alone can change a total. `first_time`
    is null in a country's first year and `last_time` in its last, as the register cannot determine
    them there. A facility is `back_after_gap` only if it missed its country's previous reported
    year: a year that the whole country skipped does not count as a gap.

    Facilities are pre-aggregated by their previous reporting year, so per-facility arrays and
    per-country window partitions are bounded by the years that the register covers.
    """
    cohort_counts = (
        current_rows(history)
        .groupBy("country_name", "facility_id")
        .agg(collect_set("reporting_year").alias("years"))
        .withColumn("reporting_year", explode("years"))
        .withColumn(
            "last_seen", expr("array_max(filter(years, y -> y < reporting_year))")
        )
        .groupBy("country_name", "reporting_year", "last_seen")
        .agg(
            expr("count(*) AS n"),
            expr("count_if(reporting_year = array_max(years)) AS ends"),
        )
    )
    year_window = Window.partitionBy("country_name").orderBy("reporting_year")
    preceding_window = year_window.rangeBetween(Window.unboundedPreceding, -1)
    following_window = year_window.rangeBetween(1, Window.unboundedFollowing)
    adjacent_years = {
        "previous_year": F.max("reporting_year").over(preceding_window),
        "next_year": F.min("reporting_year").over(following_window),
    }

    def sum_where_not_null(value_expr: str, required_col: str) -> Column:
        return F.sum(when(isnotnull(required_col), expr(value_expr)))

    return (
        cohort_counts.withColumns(adjacent_years)
        .groupBy("country_name", "reporting_year")
        .agg(
            F.sum("n").alias("facilities"),
            sum_where_not_null("if(last_seen IS NULL, n, 0)", "previous_year").alias(
                "first_time"
            ),
            expr("sum(if(last_seen < previous_year, n, 0)) AS back_after_gap"),
            sum_where_not_null("ends", "next_year").alias("last_time"),
        )
    )


def estimate_facility_counts(history: DataFrame) -> DataFrame:
    """Estimate distinct facility counts by country and year, by country, by year and overall."""
    sketches = (
        current_rows(history)
        .groupBy("country_name", "reporting_year")
        .agg(count("*").alias("rows"), distinct_sketch("facility_id").alias("sketch"))
    )
    aggregates = [
        expr("coalesce(sum(rows), 0) AS row_count"),
        distinct_estimate("sketch").alias("facilities"),
    ]
    grouping_sets = [
        ["country_name", "reporting_year"],
        ["country_name"],
        ["reporting_year"],
    ]
    level = expr("array('country_year', 'country', 'year')[grouping_id()] AS level")
    subtotals = sketches.groupingSets(
        grouping_sets, "country_name", "reporting_year"
    ).agg(level, *aggregates)
    # Unlike an empty grouping set, a global aggregate returns a row even for empty input.
    grand_total = sketches.agg(lit("all").alias("level"), *aggregates)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "level", "country_name", "reporting_year", "row_count", "facilities"
    )

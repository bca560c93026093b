"""Build the sections of the public report.

Every section except the overview reads products with one row per country or topic and year.
These do not grow with the number of works or facilities, so an unpartitioned window is safe.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from lakeproducts.functions.numbers import DECIMALS, relative_change
from lakeproducts.operators.periods import (
    find_consecutive_periods,
    format_period_ranges,
)
from lakeproducts.plans.emissions import LEFT, MISSING


@dataclass(frozen=True)
class ReportSettings:
    """Year ranges and thresholds for a report built on `as_of`."""

    as_of: date
    first_year: int = 2010
    years_compared: int = 10
    min_topic_share: float = 0.02
    emissions_base_year: int = 2019
    top_countries: int = 8

    @property
    def last_year(self) -> int:
        """The last complete publication year."""
        return self.as_of.year - 1

    @property
    def base_year(self) -> int:
        """The baseline publication year that `last_year` is compared with."""
        return self.last_year - self.years_compared


def build_overview(
    works: DataFrame, history: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Return work counts, including retracted works, and the register's latest version and year."""
    register_df = history.selectExpr(
        "struct(coalesce(max(valid_from_version), 0) AS register_version,"
        " coalesce(max(reporting_year), 0) AS register_last_year)"
    )
    year = col("publication_year")
    counts_df = works.filter("NOT is_xpac").agg(
        count("*").alias("works"),
        count_if(year == settings.last_year).alias("works_last_year"),
        count_if(year == settings.base_year).alias("works_base_year"),
    )
    return counts_df.withColumn("register", register_df.scalar()).select(
        *counts_df.columns, "register.*"
    )


def top_countries(
    by_country_year: DataFrame, countries: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Return yearly work counts for the region's top countries, ranked by works in `last_year`."""
    sort_order = [desc("last_year_works"), asc("country_name")]
    top_countries_df = (
        _filter_to_report_years(by_country_year, settings)
        .groupBy("country_code")
        .agg(
            _max_in_year(settings.last_year, "works").alias("last_year_works"),
            collect_list(struct("year", "works")).alias("series"),
        )
        .join(countries, "country_code")
        .orderBy(*sort_order)
        .limit(settings.top_countries)
    )
    return top_countries_df.withColumn("position", _position(*sort_order)).selectExpr(
        "position", "country_code", "country_name", "last_year_works", "inline(series)"
    )


def open_access_by_year(
    by_country_year: DataFrame, countries: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Compute the regional and worldwide open-access share per year."""
    return (
        _filter_to_report_years(by_country_year, settings)
        .join(
            countries.selectExpr("country_code", "true AS in_region"),
            "country_code",
            "left",
        )
        .groupBy("year")
        .agg(
            expr("sum(if(in_region, works, 0)) AS region_works"),
            expr("sum(if(in_region, open_access_works, 0)) AS region_open_access"),
            expr("sum(works) AS all_works"),
            expr("sum(open_access_works) AS all_open_access"),
        )
        .selectExpr(
            "*",
            "try_divide(region_open_access, region_works) AS region_share",
            "try_divide(all_open_access, all_works) AS world_share",
        )
    )


def latest_year_scatter(research_vs_emissions: DataFrame) -> DataFrame:
    """Return the latest year's scatter plot data. The log axes can only show positive values."""
    return (
        research_vs_emissions.selectExpr(
            "*", "rank() OVER (ORDER BY year DESC) AS recency"
        )
        .filter("recency = 1")
        .selectExpr(
            "rank() OVER (ORDER BY polymer_works DESC) AS position",
            "year",
            "country_code",
            "polymer_works",
            "polymer_facilities",
            "polymer_co2_tonnes",
            "chemical_co2_tonnes",
            "sdg_tagged_share",
            "(polymer_works > 0 AND polymer_co2_tonnes > 0) IS TRUE AS plotted",
        )
    )


def topic_shift(topic_trends: DataFrame, settings: ReportSettings) -> DataFrame:
    """Rank topics by change in share from `base_year` to `last_year`, largest gain first.

    Topics are grouped by name. If several have the same name in a year, the largest is used.
    """
    return (
        topic_trends.withColumnRenamed("publication_year", "year")
        .filter(col("year").isin(settings.base_year, settings.last_year))
        .groupBy("topic_name")
        .agg(
            _max_in_year(settings.base_year, "works").alias("works_before"),
            _max_in_year(settings.base_year, "share_of_year").alias("share_before"),
            _max_in_year(settings.last_year, "works").alias("works"),
            _max_in_year(settings.last_year, "share_of_year").alias("share"),
        )
        .filter(greatest("share_before", "share") >= settings.min_topic_share)
        .withColumn("change", F.round(col("share") - col("share_before"), DECIMALS))
        .select(_position(desc("change"), asc_nulls_last("topic_name")), "*")
    )


def emissions_by_year(chemical_sector: DataFrame) -> DataFrame:
    """Compute yearly CO2 totals, defaulting to 0, with facility and country counts."""
    return chemical_sector.groupBy(col("reporting_year").alias("year")).agg(
        expr("coalesce(sum(chemical_co2_tonnes), 0) AS chemical_co2_tonnes"),
        expr("coalesce(sum(polymer_co2_tonnes), 0) AS polymer_co2_tonnes"),
        expr("sum(polymer_facilities) AS polymer_facilities"),
        expr("count(country_code) AS countries"),
    )


def like_for_like_co2(
    chemical_sector: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Compute the CO2 change from the base year to the latest, for countries with data in both.

    A country's latest years are often missing from a release, which a simple total would show as
    a decrease. The result is empty if there is nothing to compare.
    """
    base_year = settings.emissions_base_year
    year = col("reporting_year")
    co2 = col("chemical_co2_tonnes")
    per_country_df = chemical_sector.groupBy("country_code").agg(
        F.max(year).alias("year"),
        F.max(when(year == base_year, co2)).alias("before"),
        max_by(co2, year).alias("after"),
    )
    is_comparable = expr("country_code IS NOT NULL AND before != 0 AND after != 0")
    latest_year_df = (
        per_country_df.groupBy("year")
        .agg(
            count_if(is_comparable).alias("countries"),
            F.sum(when(is_comparable, col("before"))).alias("before_tonnes"),
            F.sum(when(is_comparable, col("after"))).alias("after_tonnes"),
        )
        .orderBy(desc("year"))
        .limit(1)
    )
    return latest_year_df.filter(
        (col("year") != base_year) & (col("before_tonnes") != 0)
    ).select(
        lit(base_year).cast("bigint").alias("base_year"),
        "*",
        relative_change("before_tonnes", "after_tonnes").alias("change"),
    )


def coverage_by_name(coverage: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the coverage grid numbered in display order: by country name, then year."""
    return _with_country_name(coverage, countries).select(
        _position("country_name", "year"),
        "country_code",
        "country_name",
        "year",
        "facilities",
        "status",
    )


def coverage_gap_spans(coverage: DataFrame, countries: DataFrame) -> DataFrame:
    """Format each country's missing years and its years after leaving the register as ranges."""
    status = col("status")
    gaps_df = _with_country_name(coverage.filter(status.isin(MISSING, LEFT)), countries)
    return (
        find_consecutive_periods(gaps_df, ["country_name", "status"], "year")
        .groupBy("country_name")
        .agg(
            format_period_ranges(status == MISSING).alias("missing_years"),
            format_period_ranges(status == LEFT).alias("left_years"),
        )
    )


def _filter_to_report_years(
    by_country_year: DataFrame, settings: ReportSettings
) -> DataFrame:
    return by_country_year.withColumnRenamed("publication_year", "year").filter(
        col("year").between(settings.first_year, settings.last_year)
    )


def _max_in_year(year: int, metric: str) -> Column:
    """Return an aggregate for the maximum of `metric` in `year`, or 0 if that year has no rows."""
    return F.max(when(col("year") == year, col(metric)).otherwise(0))


def _with_country_name(coverage: DataFrame, countries: DataFrame) -> DataFrame:
    """Add `country_name`, falling back to the code for countries no longer in the lookup table."""
    return (
        coverage.withColumnRenamed("reporting_year", "year")
        .join(countries, "country_code", "left")
        .withColumn("country_name", coalesce("country_name", "country_code"))
    )


def _position(*order_by: Column | str) -> Column:
    return row_number().over(Window.orderBy(*order_by)).alias("position")

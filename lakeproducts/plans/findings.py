"""The report's headline findings, derived from its sections to keep the two consistent."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, lit, when

from lakeproducts.functions.numbers import relative_change
from lakeproducts.functions.text import format_percent
from lakeproducts.plans.report import ReportSettings

FINDINGS = ("volume", "open access", "topic", "emissions")


def headline_findings(
    overview: DataFrame,
    open_access: DataFrame,
    topic_shift: DataFrame,
    like_for_like: DataFrame,
    settings: ReportSettings,
) -> DataFrame:
    """Build up to four findings with metrics and a headline, omitting any without input data."""
    findings = [
        _build_volume_finding(overview, settings),
        _build_open_access_finding(open_access, settings),
        _build_rising_topic_finding(topic_shift, settings),
        _build_emissions_finding(like_for_like),
    ]
    named_findings = (
        df.select(lit(name).alias("finding"), "*")
        for name, df in zip(FINDINGS, findings, strict=True)
    )
    return reduce(DataFrame.union, named_findings)


def _build_volume_finding(overview: DataFrame, settings: ReportSettings) -> DataFrame:
    before = col("works_base_year")
    after = col("works_last_year")
    change = relative_change(before, after)
    headline = format_string(
        f"Research output is %s %s: %,d works in {settings.last_year},"
        f" %,d in {settings.base_year}.",
        _change_direction(before, after),
        format_percent(F.abs(change)),
        after,
        before,
    )
    return _build_finding(
        overview.filter((before > 0) & (after > 0)), before, after, change, headline
    )


def _build_open_access_finding(
    yearly_shares: DataFrame, settings: ReportSettings
) -> DataFrame:
    year, share = col("year"), col("region_share")
    first_and_last_shares = yearly_shares.agg(
        F.max(when(year == settings.first_year, share)).alias("before"),
        F.max(when(year == settings.last_year, share)).alias("after"),
    ).dropna()
    before, after = col("before"), col("after")
    headline = format_string(
        f"Open access in the region is %s, from %s of works in {settings.first_year}"
        f" to %s in {settings.last_year}.",
        _change_direction(before, after),
        format_percent(before),
        format_percent(after),
    )
    return _build_finding(first_and_last_shares, before, after, after, headline)


def _build_rising_topic_finding(
    topic_shift: DataFrame, settings: ReportSettings
) -> DataFrame:
    before = col("share_before")
    after = col("share")
    change = col("change")
    headline = format_string(
        f"%s gained most since {settings.base_year}: %.1f points, from %s to %s of a year's works.",
        coalesce("topic_name", lit("An unnamed topic")),
        change * 100,
        format_percent(before, decimals=1),
        format_percent(after, decimals=1),
    )
    top_topic = topic_shift.filter("position = 1 AND change > 0")
    return _build_finding(
        top_topic, before, after, change, headline, subject=col("topic_name")
    )


def _build_emissions_finding(like_for_like: DataFrame) -> DataFrame:
    before = col("before_tonnes")
    after = col("after_tonnes")
    change = col("change")
    headline = format_string(
        "Chemical industry CO2 is %s %s from %d to %d (countries compared: %d).",
        _change_direction(before, after),
        format_percent(F.abs(change)),
        "base_year",
        "year",
        "countries",
    )
    return _build_finding(like_for_like, before, after, change, headline)


def _build_finding(
    df: DataFrame,
    before: Column,
    after: Column,
    metric: Column,
    headline: Column,
    subject: Column | None = None,
) -> DataFrame:
    return df.select(
        lit(subject).cast("string").alias("subject"),
        before.cast("double").alias("value_before"),
        after.cast("double").alias("value_after"),
        metric.alias("figure"),
        _change_direction(before, after).alias("direction"),
        headline.alias("headline"),
    )


def _change_direction(before: Column, after: Column) -> Column:
    return when(after >= before, "up").otherwise("down")

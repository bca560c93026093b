"""Research domain transformations: stage, filter and aggregate stored works into products."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, explode, lit

from lakeproducts.functions.arrays import distinct_present, has_elements
from lakeproducts.functions.flags import is_true
from lakeproducts.functions.numbers import mean_of, share
from lakeproducts.operators.compare import diff_by_key

# Stored columns read by `countable_works`, and the additional inputs of `explode_work_countries`.
COUNTABLE_INPUTS = ("is_retracted", "is_xpac", "publication_year")
COUNTRY_INPUTS = ("country_codes", "is_oa", "sdg_ids", "cited_by_count", "fwci")


def is_open_access() -> Column:
    """Return whether a stored work is open access, treating null as false."""
    return is_true("is_oa")


def citations() -> Column:
    """Return a stored work's citation count, treating null as 0."""
    return coalesce("cited_by_count", lit(0))


def stage_works(works: DataFrame, as_of: date) -> DataFrame:
    """Rename columns for downstream consumers, fill in defaults and flag future-dated works."""
    return works.select(
        col("id").alias("work_id"),
        "doi",
        "title",
        "publication_date",
        "publication_year",
        col("type").alias("work_type"),
        "language",
        is_true("is_retracted").alias("is_retracted"),
        is_true("is_xpac").alias("is_xpac"),
        "topic_id",
        "topic_name",
        "topic_score",
        is_open_access().alias("is_open_access"),
        "oa_status",
        citations().alias("cited_by_count"),
        "fwci",
        "sdg_ids",
        has_elements("sdg_ids").alias("has_sdg"),
        "country_codes",
        "institution_ids",
        is_true(col("publication_date") > as_of).alias("is_future_dated"),
        is_true(is_future_year(as_of)).alias("is_beyond_current_year"),
        "updated_date",
        "source",
    )


def countable_works(works: DataFrame, as_of: date) -> DataFrame:
    """Filter to the works included in yearly metrics.

    Excludes retracted works, the expansion set (sparse metadata), and works with a null or future
    year. Future dates within the current year are kept because journals postdate issues.
    """
    has_plausible_year = col("publication_year") <= as_of.year
    return works.filter(
        ~is_true("is_retracted") & ~is_true("is_xpac") & has_plausible_year
    )


def find_works_beyond_current_year(works: DataFrame, as_of: date) -> DataFrame:
    """Return works dated in a later year than `as_of`, which are likely data errors."""
    future_df = works.filter(is_future_year(as_of))
    return future_df.selectExpr(
        "id AS work_id", "publication_date", "type AS work_type"
    )


def explode_work_countries(countable_df: DataFrame) -> DataFrame:
    """Explode works to one row per work and distinct institution country."""
    return countable_df.select(
        col("id").alias("work_id"),
        explode(distinct_present("country_codes")).alias("country_code"),
        "publication_year",
        is_open_access().alias("is_open_access"),
        has_elements("sdg_ids").alias("has_sdg"),
        citations().alias("cited_by_count"),
        "fwci",
    )


def works_by_country_year(countable_df: DataFrame) -> DataFrame:
    """Aggregate counts, shares and impact by country and year. A work counts once per country."""
    work_count = count("*")
    oa_count = count_if("is_open_access")
    sdg_count = count_if("has_sdg")
    return (
        explode_work_countries(countable_df)
        .groupBy("country_code", product_year())
        .agg(
            work_count.alias("works"),
            oa_count.alias("open_access_works"),
            share(oa_count, work_count).alias("open_access_share"),
            sdg_count.alias("sdg_tagged_works"),
            share(sdg_count, work_count).alias("sdg_tagged_share"),
            F.sum("cited_by_count").alias("citations"),
            mean_of("fwci").alias("mean_fwci"),
        )
    )


def topic_trends(countable_df: DataFrame) -> DataFrame:
    """Count works by topic and year, with each topic's share of that year's works with a topic."""
    year_total = F.sum("works").over(Window.partitionBy("publication_year"))
    return (
        countable_df.filter("topic_id IS NOT NULL")
        # Pre-aggregate by name so the pass over all works can use a hash aggregate.
        .groupBy("topic_id", "topic_name", product_year())
        .count()
        .repartition("publication_year")
        .groupBy("topic_id", "publication_year")
        .agg(F.max("topic_name").alias("topic_name"), F.sum("count").alias("works"))
        .withColumn("share_of_year", share("works", year_total))
        .select("topic_id", "topic_name", "publication_year", "works", "share_of_year")
    )


def find_topic_count_mismatches(
    countable_df: DataFrame, trends_df: DataFrame
) -> DataFrame:
    """Return the years whose topic counts do not sum to the countable works with a topic."""
    expected_df = (
        countable_df.filter("topic_id IS NOT NULL").groupBy(product_year()).count()
    )
    actual_df = trends_df.groupBy("publication_year").agg(F.sum("works").alias("count"))
    return diff_by_key(
        expected_df, actual_df, ["publication_year"], ["count"]
    ).selectExpr(
        "publication_year", "count_before AS expected", "count_after AS actual"
    )


def diff_country_year_metrics(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows whose main metrics differ between two builds of `works_by_country_year`."""
    key = ["country_code", "publication_year"]
    metrics = ["works", "open_access_works", "citations"]
    return diff_by_key(
        before.select(*key, *metrics), after.select(*key, *metrics), key, metrics
    )


def product_year() -> Column:
    """Cast `publication_year` to bigint to match the product schemas."""
    return col("publication_year").cast("bigint").alias("publication_year")


def is_future_year(as_of: date) -> Column:
    """Return whether a work is dated in a later year than `as_of`, or null if it has no year."""
    return col("publication_year") > as_of.year

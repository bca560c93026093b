"""Additional analyses of works: exclusions, indexing lag, SDGs, institutions and citations."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    percentile_approx,
    posexplode_outer,
    when,
)

from lakeproducts.functions.arrays import (
    distinct_filled,
    distinct_present,
    coalesce_to_empty_array,
)
from lakeproducts.functions.numbers import share
from lakeproducts.functions.sketches import distinct_estimate, distinct_sketch
from lakeproducts.plans.feed import WINDOW_DAYS
from lakeproducts.plans.research import citations, is_open_access, product_year

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 1000


def compute_counting_funnel(works: DataFrame, as_of: date) -> DataFrame:
    """Count works per year by first exclusion reason, and countable works lacking topic/country."""
    category = (
        when(col("is_retracted"), "retracted")
        .when(col("is_xpac"), "xpac")
        .when(col("publication_year") <= as_of.year, "countable")
        .otherwise("bad_year")
    )
    categories = ("retracted", "xpac", "bad_year", "countable")
    is_countable = category == "countable"
    return works.groupBy("publication_year").agg(
        count("*").alias("stored"),
        *(count_if(category == name).alias(name) for name in categories),
        count_if(is_countable & isnull("topic_id")).alias("without_topic"),
        count_if(is_countable & array_max("country_codes").isNull()).alias(
            "without_country"
        ),
    )


def late_indexed_works(works: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Count works indexed too late for the feed's lookback window, by month of indexing.

    The exact median lag is computed from a daily histogram, whose size the date range bounds.
    """
    lag_histogram_df = (
        works.selectExpr(
            "trunc(date(created_date), 'month') AS created_month",
            "datediff(date(created_date), publication_date) AS lag",
        )
        .filter("lag IS NOT NULL")
        .groupBy("created_month", "lag")
        .count()
    )
    total_count = F.sum("count")
    late_count = F.sum(when(col("lag") > window_days, col("count")).otherwise(0))
    return lag_histogram_df.groupBy("created_month").agg(
        total_count.alias("works"),
        late_count.alias("late_works"),
        share(late_count, total_count).alias("late_share"),
        expr("percentile(lag, 0.5, count) AS median_lag_days"),
    )


def compute_sdg_trends(countable_df: DataFrame) -> DataFrame:
    """Count works by sustainable development goal and year, with their share of the year total."""
    # Also count every work under a null SDG to get the yearly total in the same scan.
    sdg_ids = array_append(
        coalesce_to_empty_array(distinct_present("sdg_ids")), lit(None).cast("string")
    )
    year_total = F.max("works").over(Window.partitionBy("publication_year"))
    return (
        countable_df.withColumn("sdg_id", explode(sdg_ids))
        .groupBy("sdg_id", product_year())
        .agg(
            count("*").alias("works"),
            count_if(is_open_access()).alias("open_access_works"),
        )
        .withColumn("share_of_year", share("works", year_total))
        .filter("sdg_id IS NOT NULL")
    )


def estimate_institutions_by_topic(countable_df: DataFrame) -> DataFrame:
    """Estimate distinct institutions by topic and year, with topic subtotals under a null year."""
    yearly_df = (
        countable_df.filter("topic_id IS NOT NULL")
        .select(
            "topic_id",
            "publication_year",
            posexplode_outer(distinct_filled("institution_ids")).alias(
                "nth", "institution"
            ),
        )
        .groupBy("topic_id", "publication_year")
        .agg(
            expr("count_if(coalesce(nth, 0) = 0) AS works"),
            distinct_sketch("institution").alias("sketch"),
        )
    )
    grouping_sets = [["topic_id", "publication_year"], ["topic_id"]]
    return yearly_df.groupingSets(grouping_sets, "topic_id", "publication_year").agg(
        F.sum("works").alias("works"), distinct_estimate("sketch").alias("institutions")
    )


def citation_quantiles(countable_df: DataFrame) -> DataFrame:
    """Compute approximate citation quantiles by year and open-access status."""
    quantiles = percentile_approx(citations(), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return countable_df.groupBy(
        "publication_year", is_open_access().alias("is_open_access")
    ).agg(
        count("*").alias("works"),
        F.max(citations()).alias("max_citations"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(("p50", "p90", "p99"))
        ),
    )

"""Research metrics by country and year, stored as sums so replaced works can be subtracted."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from lakeproducts.functions.numbers import (
    EXACT_SUM_TYPE,
    to_exact_decimal,
    overflow_value,
    rounded_mean,
)
from lakeproducts.plans.research import (
    countable_works,
    product_year,
    explode_work_countries,
)
from lakeproducts.schemas import BIGINT, DOUBLE, STRING, struct

COUNTRY_YEAR_KEY = ["country_code", "publication_year"]

_COUNTS = struct(
    works=BIGINT, open_access_works=BIGINT, sdg_tagged_works=BIGINT, citations=BIGINT
)
_SUMS = struct(_COUNTS, fwci_works=BIGINT, fwci_sum=EXACT_SUM_TYPE)

# Doubles cannot be subtracted from a sum exactly, so FWCI values too large for the decimal sum
# are never summed. Instead, each such value gets its own row with a count of its works.
TOTALS = struct(
    struct(country_code=STRING, publication_year=BIGINT, outsized_fwci=DOUBLE), _SUMS
)


def initial(works: DataFrame, as_of: date) -> DataFrame:
    """Compute the totals from the full works table."""
    return _sum_deltas(_compute_deltas(works, as_of))


def updated(
    totals: DataFrame, removed: DataFrame, added: DataFrame, as_of: date
) -> DataFrame:
    """Incrementally apply `removed` and `added` works to the totals, dropping empty groups."""
    deltas_df = _compute_deltas(removed, as_of, taken_back=True).union(
        _compute_deltas(added, as_of)
    )
    return _sum_deltas(totals.union(deltas_df))


def totals_to_metrics(totals: DataFrame) -> DataFrame:
    """Convert the totals to output metrics, replacing the FWCI sum and count with the mean."""
    mean_fwci = rounded_mean(col("fwci_sum"), col("outsized_fwci"), col("fwci_works"))
    counts = (F.sum(name).alias(name) for name in _COUNTS.names)
    return totals.groupBy(COUNTRY_YEAR_KEY).agg(*counts, mean_fwci.alias("mean_fwci"))


def _compute_deltas(
    works: DataFrame, as_of: date, taken_back: bool = False
) -> DataFrame:
    metrics = {
        "works": lit(1),
        "open_access_works": col("is_open_access"),
        "sdg_tagged_works": col("has_sdg"),
        "citations": col("cited_by_count"),
        "fwci_works": isnotnull("fwci"),
        "fwci_sum": to_exact_decimal("fwci"),
    }
    typed_metrics = {
        field.name: metrics[field.name].cast(field.dataType) for field in _SUMS
    }
    deltas = [
        (-value if taken_back else value).alias(name)
        for name, value in typed_metrics.items()
    ]
    overflow_fwci = overflow_value("fwci").alias("outsized_fwci")
    work_countries_df = explode_work_countries(countable_works(works, as_of))
    return work_countries_df.select(
        "country_code", product_year(), overflow_fwci, *deltas
    )


def _sum_deltas(deltas_df: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in _SUMS.names]
    return (
        deltas_df.groupBy(*COUNTRY_YEAR_KEY, "outsized_fwci")
        .agg(*sums)
        .filter("works > 0")
    )

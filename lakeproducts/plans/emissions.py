"""Transformations that build the sustainability products from the emissions register's history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    when,
)

from lakeproducts.operators.compare import diff_by_key
from lakeproducts.operators.history import current_rows, get_revisions
from lakeproducts.operators.periods import build_period_grid
from lakeproducts.schemas import RELEASE_KEY

# The register's codes and names for the sector, activity and pollutants that products filter on.
CHEMICAL_SECTOR = "4"
POLYMER_ACTIVITY = "4(a)(viii)"
CO2 = "Carbon dioxide (CO2)"
NMVOC = "Non-methane volatile organic compounds (NMVOC)"

# The statuses of a country in a reporting year.
REPORTED = "reported"
MISSING = "missing"
LEFT = "left"
NOT_YET_REPORTING = "not yet reporting"


def kg_to_tonnes(kg_col: str) -> Column:
    """Convert a column from kilograms to tonnes without rounding."""
    return col(kg_col) / 1000


def current_air_releases(history: DataFrame, countries: DataFrame) -> DataFrame:
    """Enrich the current rows with country code, tonnes and activity flags. No row is dropped."""
    return (
        current_rows(history)
        .join(countries, "country_name", "left")
        .select(
            *RELEASE_KEY,
            "country_code",
            "country_name",
            "sector_code",
            "annex_activity",
            "releases_kg",
            kg_to_tonnes("releases_kg").alias("releases_tonnes"),
            "confidentiality_reason",
            col("sector_code")
            .eqNullSafe(CHEMICAL_SECTOR)
            .alias("is_chemical_industry"),
            col("annex_activity")
            .eqNullSafe(POLYMER_ACTIVITY)
            .alias("is_polymer_production"),
            "valid_from_version",
        )
    )


def chemical_sector_by_country_year(current_releases: DataFrame) -> DataFrame:
    """Aggregate chemical facilities and releases by country and year, with polymer subtotals.

    Confidential values are counted, not summed, and a sum over no values is null, not 0.
    Pre-aggregating by facility gives both distinct counts without expanding the rows.
    """
    year = col("reporting_year").cast("bigint").alias("reporting_year")
    is_polymer = col("is_polymer_production")
    is_co2 = col("pollutant") == CO2
    is_nmvoc = col("pollutant") == NMVOC
    facility_totals = (
        current_releases.filter("is_chemical_industry")
        .groupBy("country_code", year, "facility_id")
        .agg(
            bool_or(is_polymer).alias("makes_polymers"),
            _sum_tonnes_where(is_co2).alias("co2"),
            _sum_tonnes_where(is_co2 & is_polymer).alias("polymer_co2"),
            _sum_tonnes_where(is_nmvoc & is_polymer).alias("polymer_nmvoc"),
            count_if(isnull("releases_kg")).alias("confidential"),
        )
    )
    return facility_totals.groupBy("country_code", "reporting_year").agg(
        expr("count(*) AS chemical_facilities"),
        expr("count_if(makes_polymers) AS polymer_facilities"),
        expr("sum(co2) AS chemical_co2_tonnes"),
        expr("sum(polymer_co2) AS polymer_co2_tonnes"),
        expr("sum(polymer_nmvoc) AS polymer_nmvoc_tonnes"),
        expr("sum(confidential) AS confidential_values"),
    )


def air_release_revisions(history: DataFrame) -> DataFrame:
    """Return the old and new values of every record that a later version revised or withdrew."""
    return get_revisions(history, RELEASE_KEY, "releases_kg").selectExpr(
        "facility_id",
        "bigint(reporting_year) AS reporting_year",
        "pollutant",
        "bigint(valid_from_version) AS from_version",
        "bigint(valid_to_version) AS revised_in_version",
        "previous AS previous_releases_kg",
        "revised AS revised_releases_kg",
        "change_type",
    )


def reporting_coverage(
    snapshot: DataFrame, countries: DataFrame, exits: DataFrame
) -> DataFrame:
    """Return the reporting status of each listed country and year in one register snapshot.

    Without a status, a missing country would look like a drop in emissions. Gaps are never imputed.
    """
    facility_counts = (
        snapshot.join(countries, "country_name")
        .groupBy("country_code", "reporting_year")
        .agg(count_distinct("facility_id").alias("facilities"))
    )
    year = col("reporting_year")
    status = (
        when(col("facilities") > 0, REPORTED)
        .when(year < col("first_period"), NOT_YET_REPORTING)
        .when(year > col("last_reporting_year"), LEFT)
        .otherwise(MISSING)
    )
    return (
        build_period_grid(
            facility_counts, "country_code", "reporting_year", "facilities"
        )
        .join(exits, "country_code", "left")
        .select(
            "country_code", year.cast("bigint"), "facilities", status.alias("status")
        )
    )


def find_reporting_gaps(coverage: DataFrame) -> DataFrame:
    """Return the country-year pairs where reporting was expected but no facility reported."""
    return coverage.filter(col("status") == MISSING).select(
        "country_code", "reporting_year"
    )


def diff_coverage(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows whose status differs between two builds of `reporting_coverage`."""
    key_cols = ["country_code", "reporting_year"]
    return diff_by_key(before, after, key_cols, ["status"]).select(
        *key_cols,
        "status_before",
        "status_after",
        "facilities_before",
        "facilities_after",
    )


def find_unlisted_countries(current_releases: DataFrame) -> DataFrame:
    """Summarize the records for each country name missing from the country lookup.

    Any such country with nonzero `chemical_values` blocks two products from being published.
    """
    return (
        current_releases.filter("country_code IS NULL")
        .groupBy("country_name")
        .agg(
            count_distinct("facility_id").alias("facilities"),
            count("*").alias("current_values"),
            count_if("is_chemical_industry").alias("chemical_values"),
            F.min("valid_from_version").alias("since_version"),
        )
    )


def _sum_tonnes_where(condition: Column) -> Column:
    return F.sum(when(condition, col("releases_tonnes")))

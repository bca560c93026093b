"""The cross-domain product, built from research and emissions products, never their raw tables."""

from pyspark.sql import DataFrame


def research_vs_emissions(
    by_country_year: DataFrame, chemical_sector: DataFrame
) -> DataFrame:
    """Join research output to chemical and polymer emissions. No causal link is implied.

    Emissions are the left side of the join and determine which countries and years appear.
    """
    research_df = by_country_year.withColumnRenamed("publication_year", "year")
    return (
        chemical_sector.withColumnRenamed("reporting_year", "year")
        .join(research_df, ["country_code", "year"], "left")
        .selectExpr(
            "country_code",
            "year",
            "coalesce(works, 0) AS polymer_works",
            "sdg_tagged_share",
            "open_access_share",
            "polymer_facilities",
            "polymer_co2_tonnes",
            "chemical_facilities",
            "chemical_co2_tonnes",
        )
    )

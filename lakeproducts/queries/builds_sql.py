"""DuckDB SQL for the expected results of a full build and a full refresh."""

from lakeproducts.queries.products_sql import (
    AIR_RELEASE_REVISIONS,
    ALL_PRODUCTS,
    TOPIC_TRENDS,
    research_vs_emissions_sql,
    by_country_year,
    chemical_sector_sql,
    reporting_coverage_sql,
)
from lakeproducts.queries.quality_sql import PRODUCT_CHECKS
from lakeproducts.queries.register_sql import RELEASE_LOAD
from lakeproducts.queries.works_sql import REFRESHED_WORKS

_REQUIRED_COLUMNS = {
    "works_by_country_year": "country_code || publication_year",
    "topic_trends": "topic_id || publication_year",
    "chemical_sector_by_country_year": "country_code || reporting_year",
    "air_release_revisions": "facility_id || reporting_year",
    "reporting_coverage": "country_code || reporting_year",
    "research_vs_emissions": "country_code || year",
}

_PRODUCT_BUILD_STATS = " UNION ALL ".join(
    f"SELECT '{name}' AS product, count(*) AS row_count, count({required}) = count(*) AS is_whole"
    f" FROM {name}"
    for name, required in _REQUIRED_COLUMNS.items()
)

PRODUCTS_BUILD = f"""
WITH {ALL_PRODUCTS}, built AS ({_PRODUCT_BUILD_STATS}), checks AS ({PRODUCT_CHECKS})
SELECT product, row_count,
       is_whole AND (product != 'research_vs_emissions' OR (
           SELECT bool_and(is_whole) FROM built WHERE product LIKE '%by_country_year'
       )) AS published,
       (SELECT count(*) FROM checks WHERE table_name = product AND failures > 0) AS failed_checks
FROM built"""

FULL_REFRESH = f"""
WITH new_works AS ({REFRESHED_WORKS}), new_history AS ({RELEASE_LOAD})
{research_vs_emissions_sql("new_works", "new_history")}"""


def _catalog_after_build_sql(build_number: int, works: str, history: str) -> str:
    """Return SQL for each table's metadata and publish eligibility, given `works` and `history`."""
    chemical_sql = chemical_sector_sql(history)
    no_null_countries = f"NOT EXISTS (FROM ({chemical_sql}) WHERE country_code IS NULL)"
    works_deps = ["research.works"]
    history_deps = ["sustainability.air_releases"]
    join_deps = [
        "research.works_by_country_year",
        "sustainability.chemical_sector_by_country_year",
    ]
    trends_sql = f"WITH works AS (FROM {works}) FROM ({TOPIC_TRENDS})"
    revisions_sql = (
        f"WITH air_releases AS (FROM {history}) FROM ({AIR_RELEASE_REVISIONS})"
    )
    tables = [
        (*works_deps, f"FROM {works}", [], "true"),
        (*history_deps, f"FROM {history}", [], "true"),
        (join_deps[0], by_country_year(works), works_deps, "true"),
        ("research.topic_trends", trends_sql, works_deps, "true"),
        (join_deps[1], chemical_sql, history_deps, no_null_countries),
        ("sustainability.air_release_revisions", revisions_sql, history_deps, "true"),
        (
            "sustainability.reporting_coverage",
            reporting_coverage_sql(history),
            history_deps,
            "true",
        ),
        (
            "products.research_vs_emissions",
            research_vs_emissions_sql(works, history),
            join_deps,
            no_null_countries,
        ),
    ]
    return " UNION ALL ".join(
        f"""SELECT {build_number} AS build, '{name}' AS table_name, {accepted} AS accepted,
                   (SELECT count(*) FROM ({query})) AS row_count,
                   (SELECT list_sort(json_keys(to_json(struct_pack(*COLUMNS(t.*)))))
                    FROM (SELECT 1) LEFT JOIN ({query}) t ON false) AS column_names,
                   {upstream}::VARCHAR[] AS upstream_products"""
        for name, query, upstream, accepted in tables
    )


PRODUCT_CATALOG = f"""
WITH old_works AS (FROM works), old_history AS (FROM air_releases),
new_works AS (SELECT *, NULL AS loaded_at FROM ({REFRESHED_WORKS})),
new_history AS (SELECT *, NULL AS loaded_at FROM ({RELEASE_LOAD}))
SELECT build, table_name, bool_or(accepted) OVER so_far AS available,
       max_by(row_count, build) FILTER (accepted) OVER so_far AS row_count,
       if(available, column_names, NULL) AS column_names, upstream_products
FROM ({_catalog_after_build_sql(1, "old_works", "old_history")}
      UNION ALL {_catalog_after_build_sql(2, "new_works", "new_history")})
WINDOW so_far AS (PARTITION BY table_name ORDER BY build)"""

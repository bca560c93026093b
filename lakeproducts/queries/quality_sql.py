"""DuckDB SQL for the data quality checks and job monitoring queries."""

from lakeproducts.queries.products_sql import (
    ALL_PRODUCTS,
    CURRENT_AIR_RELEASES,
    REPORTING_COVERAGE,
)


def _failure_count_sql(
    table: str, column: str, check_name: str, from_clause: str
) -> str:
    labels = f"'{table}' AS table_name, '{column}' AS column_name, '{check_name}' AS check_name"
    return f"SELECT {labels}, count(*) AS failures FROM {from_clause}"


def _unique_check_sql(table: str, *keys: str) -> str:
    non_null_keys = (
        f"(SELECT {', '.join(keys)} FROM {table}) WHERE COLUMNS(*) IS NOT NULL"
    )
    duplicate_keys = f"(SELECT * FROM {non_null_keys} GROUP BY ALL HAVING count(*) > 1)"
    return _failure_count_sql(
        table, keys[0] if len(keys) == 1 else "key", "unique", duplicate_keys
    )


def _not_null_check_sql(table: str, column: str) -> str:
    return _failure_count_sql(
        table, column, "not_null", f"{table} WHERE {column} IS NULL"
    )


def _range_check_sql(table: str, column: str, min_value: int, max_value: int) -> str:
    out_of_range = (
        f"{table} WHERE {table}.{column} NOT BETWEEN {min_value} AND {max_value}"
    )
    return _failure_count_sql(table, column, "within_range", out_of_range)


def _accepted_values_check_sql(table: str, column: str, *values: str) -> str:
    return _failure_count_sql(
        table, column, "accepted_values", f"{table} WHERE {column} NOT IN {values}"
    )


SOURCE_CHECKS = (
    f"WITH current_air_releases AS ({CURRENT_AIR_RELEASES}) "
    + " UNION ALL ".join(
        [
            _unique_check_sql("works", "id"),
            _not_null_check_sql("works", "id"),
            _not_null_check_sql("works", "updated_date"),
            _not_null_check_sql("works", "is_xpac"),
            _accepted_values_check_sql("works", "source", "snapshot", "api"),
            _not_null_check_sql("air_releases", "facility_id"),
            _not_null_check_sql("air_releases", "reporting_year"),
            _not_null_check_sql("air_releases", "pollutant"),
            _not_null_check_sql("air_releases", "valid_from_version"),
            _unique_check_sql(
                "current_air_releases", "facility_id", "reporting_year", "pollutant"
            ),
            _not_null_check_sql("current_air_releases", "country_code"),
            _unique_check_sql("reporting_countries", "country_name"),
            _not_null_check_sql("reporting_countries", "country_name"),
            _unique_check_sql("reporting_countries", "country_code"),
            _not_null_check_sql("reporting_countries", "country_code"),
            _unique_check_sql("reporting_exits", "country_code"),
            _not_null_check_sql("reporting_exits", "country_code"),
        ]
    )
)

PRODUCT_CHECKS = f"WITH {ALL_PRODUCTS} " + " UNION ALL ".join(
    [
        _unique_check_sql("works_by_country_year", "country_code", "publication_year"),
        _not_null_check_sql("works_by_country_year", "country_code"),
        _not_null_check_sql("works_by_country_year", "publication_year"),
        _range_check_sql("works_by_country_year", "works", 1, 10_000_000),
        _range_check_sql("works_by_country_year", "open_access_share", 0, 1),
        _range_check_sql("works_by_country_year", "sdg_tagged_share", 0, 1),
        _unique_check_sql("topic_trends", "topic_id", "publication_year"),
        _not_null_check_sql("topic_trends", "topic_id"),
        _range_check_sql("topic_trends", "share_of_year", 0, 1),
        _unique_check_sql(
            "chemical_sector_by_country_year", "country_code", "reporting_year"
        ),
        _not_null_check_sql("chemical_sector_by_country_year", "country_code"),
        _range_check_sql(
            "chemical_sector_by_country_year", "chemical_facilities", 1, 100_000
        ),
        _range_check_sql(
            "chemical_sector_by_country_year", "chemical_co2_tonnes", 0, 1_000_000_000
        ),
        _accepted_values_check_sql(
            "air_release_revisions", "change_type", "revised", "withdrawn"
        ),
        _unique_check_sql("reporting_coverage", "country_code", "reporting_year"),
        _not_null_check_sql("reporting_coverage", "country_code"),
        _accepted_values_check_sql(
            "reporting_coverage",
            "status",
            "reported",
            "missing",
            "left",
            "not yet reporting",
        ),
        _unique_check_sql("research_vs_emissions", "country_code", "year"),
    ]
)

HISTORY_VIOLATIONS = """
SELECT facility_id, reporting_year, pollutant,
       if(valid_to_version IS NULL, 'two current rows', 'empty or reversed range') AS problem
FROM air_releases
QUALIFY ifnull(
    valid_to_version <= valid_from_version,
    row_number() OVER (PARTITION BY facility_id, reporting_year, pollutant, valid_to_version) = 2
)"""

HISTORY_OVERLAPS = """
SELECT facility_id, reporting_year, pollutant, version, count(*) AS valid_rows,
       min(releases_kg) AS min_kg, max(releases_kg) AS max_kg
FROM air_releases
JOIN (SELECT DISTINCT facility_id, reporting_year, pollutant, valid_from_version AS version
      FROM air_releases) USING (facility_id, reporting_year, pollutant)
WHERE valid_from_version <= version AND ifnull(valid_to_version > version, true)
GROUP BY ALL HAVING valid_rows > 1"""

WORKS_BEYOND_CURRENT_YEAR = """
SELECT id AS work_id, publication_date, type AS work_type
FROM works WHERE publication_year > 2026"""

REPORTING_GAPS = f"""
SELECT * EXCLUDE (facilities, status) FROM ({REPORTING_COVERAGE}) WHERE status = 'missing'"""

UNLISTED_COUNTRIES = """
SELECT country_name, count(DISTINCT facility_id) AS facilities, count(*) AS current_values,
       count(*) FILTER (sector_code = '4') AS chemical_values,
       min(valid_from_version) AS since_version
FROM air_releases ANTI JOIN reporting_countries USING (country_name)
WHERE valid_to_version IS NULL
GROUP BY 1"""

RUN_WATCH = """
SELECT job_name, run_id, status, start_date,
       CASE WHEN run_id IS NULL THEN 'no run'
            WHEN status IN ('FAILED', 'TIMED_OUT', 'ABORTED') THEN 'failed'
            WHEN status != 'RUNNING'
                 AND start_date + to_hours(limit_hours) < TIMESTAMP '2026-10-06 12:00:00'
                 THEN 'overdue' END AS problem,
       if(problem = 'failed', nullif(error, ''), NULL) AS error
FROM watched_jobs LEFT JOIN job_runs USING (job_name)
QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY start_date DESC, run_id DESC) = 1"""

FAILURE_STREAKS = """
SELECT job_name, count(*) AS failed_runs, min(start_date) AS failing_since, last_success,
       nullif(first(error ORDER BY start_date DESC, run_id DESC), '') AS last_error
FROM (SELECT *, max(success) OVER (PARTITION BY job_name) AS last_success,
             count(success) OVER (PARTITION BY job_name ORDER BY start_date DESC, run_id DESC)
                 AS later_successes
      FROM (SELECT DISTINCT *, if(status = 'SUCCEEDED', start_date, NULL) AS success FROM job_runs))
WHERE status IN ('FAILED', 'TIMED_OUT', 'ABORTED') AND later_successes = 0
GROUP BY job_name, last_success"""

PRODUCT_FRESHNESS = """
SELECT product_name, kind, freshness_sla_hours, max(committed_at) AS last_write,
       date_diff('microsecond', last_write, TIMESTAMP '2026-10-06 12:00:00') / 3.6e9 AS age_hours,
       CASE WHEN last_write IS NULL THEN 'no write'
            WHEN nullif(freshness_sla_hours, 0) IS NULL THEN 'no target'
            WHEN age_hours > freshness_sla_hours THEN 'late' ELSE 'ok' END AS status
FROM data_products LEFT JOIN table_commits ON table_name = product_name
GROUP BY 1, 2, 3"""

FRESHNESS_BREACHES = """
SELECT product_name, freshness_sla_hours, last_write, next_write,
       date_diff('microsecond', last_write, ifnull(next_write, TIMESTAMP '2026-10-06 12:00:00'))
           / 3.6e9 AS pause_hours
FROM (SELECT table_name AS product_name, committed_at AS last_write,
             lead(committed_at) OVER (PARTITION BY table_name ORDER BY committed_at) AS next_write
      FROM table_commits)
JOIN data_products USING (product_name)
WHERE freshness_sla_hours > 0 AND pause_hours > freshness_sla_hours"""

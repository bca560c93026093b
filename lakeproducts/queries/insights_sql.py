"""DuckDB SQL for the exact analyses and the ground truth for the approximate queries."""

from lakeproducts.queries.products_sql import countable, rounded_share_sql

COUNTING_FUNNEL = """
SELECT publication_year, count(*) AS stored, count(*) FILTER (is_retracted) AS retracted,
       count(*) FILTER (is_retracted IS NOT TRUE AND is_xpac) AS xpac,
       count(*) FILTER (is_regular AND NOT counts) AS bad_year,
       count(*) FILTER (counts) AS countable,
       count(*) FILTER (counts AND topic_id IS NULL) AS without_topic,
       count(*) FILTER (counts AND ifnull(list_count(country_codes), 0) = 0) AS without_country
FROM (SELECT *, is_retracted IS NOT TRUE AND NOT is_xpac AS is_regular,
             is_regular AND ifnull(publication_year <= 2026, false) AS counts
      FROM works)
GROUP BY 1"""

LATE_INDEXED_WORKS = f"""
SELECT date_trunc('month', created_date)::DATE AS created_month, count(*) AS works,
       count(*) FILTER (days > 30) AS late_works,
       {rounded_share_sql("late_works", "count(*)")} AS late_share, median(days) AS median_lag_days
FROM (SELECT created_date, created_date::DATE - publication_date AS days FROM works)
WHERE days IS NOT NULL
GROUP BY 1"""

SDG_TRENDS = f"""
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY publication_year) AS total FROM {countable()})
SELECT sdg_id, publication_year::BIGINT AS publication_year, count(*) AS works,
       count(*) FILTER (is_oa) AS open_access_works,
       {rounded_share_sql("count(*)", "max(total)")} AS share_of_year
FROM (SELECT *, unnest(list_distinct(sdg_ids)) AS sdg_id FROM sized)
GROUP BY 1, 2"""

COUNTRY_COLLABORATION = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS n
    FROM (SELECT id, publication_year, unnest(list_distinct(country_codes)) AS country
          FROM {countable()})
    WHERE country != '')
SELECT a.country AS country_a, b.country AS country_b,
       a.publication_year::BIGINT AS publication_year, count(*) AS works,
       sum(2 / (a.n * (a.n - 1))) AS fractional_works
FROM members a JOIN members b ON a.id = b.id AND a.country < b.country
GROUP BY 1, 2, 3"""

FACILITY_TURNOVER = """
WITH reports AS (
    SELECT *, dense_rank() OVER (PARTITION BY country_name ORDER BY reporting_year) AS nth,
           reporting_year = max(reporting_year) OVER (PARTITION BY country_name) AS is_latest
    FROM (SELECT DISTINCT country_name, facility_id, reporting_year
          FROM air_releases WHERE valid_to_version IS NULL))
SELECT country_name, reporting_year, count(*) AS facilities,
       if(nth = 1, NULL, count(*) - count(previous)) AS first_time,
       count(*) FILTER (previous < nth - 1) AS back_after_gap,
       if(is_latest, NULL, count(*) - count(next)) AS last_time
FROM (SELECT *, lag(nth) OVER years AS previous, lead(nth) OVER years AS next FROM reports
      WINDOW years AS (PARTITION BY country_name, facility_id ORDER BY nth))
GROUP BY 1, 2, nth, is_latest"""

EXACT_INSTITUTIONS = f"""
SELECT topic_id, publication_year, count(DISTINCT id) AS works,
       count(DISTINCT nullif(institution, '')) AS institutions
FROM (SELECT *, unnest(list_append(institution_ids, '')) AS institution FROM {countable()})
WHERE topic_id IS NOT NULL
GROUP BY topic_id, ROLLUP (publication_year)"""

EXACT_FACILITIES = """
SELECT ['country_year', 'country', 'year', 'all'][grouping(country_name, reporting_year) + 1]
           AS level,
       country_name, reporting_year, count(*) AS row_count,
       count(DISTINCT facility_id) AS facilities
FROM air_releases WHERE valid_to_version IS NULL
GROUP BY CUBE (country_name, reporting_year)"""

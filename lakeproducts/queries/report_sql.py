"""DuckDB SQL for the report sections."""

from lakeproducts.queries.products_sql import (
    CHEMICAL_SECTOR_BY_COUNTRY_YEAR,
    REPORTING_COVERAGE,
    RESEARCH_VS_EMISSIONS,
    TOPIC_TRENDS,
    WORK_COUNTRIES,
)

REPORT_OVERVIEW = """
SELECT count(*) AS works, count(*) FILTER (publication_year = 2025) AS works_last_year,
       count(*) FILTER (publication_year = 2015) AS works_base_year,
       ifnull((SELECT max(valid_from_version) FROM air_releases), 0) AS register_version,
       ifnull((SELECT max(reporting_year) FROM air_releases), 0) AS register_last_year
FROM works WHERE NOT is_xpac"""

TOP_COUNTRIES = f"""
WITH series AS (
    SELECT country_code, country_name,
           sum(count(*) FILTER (publication_year = 2025))
               OVER (PARTITION BY country_code)::BIGINT AS last_year_works,
           publication_year::BIGINT AS year, count(*) AS works
    FROM ({WORK_COUNTRIES}) JOIN reporting_countries USING (country_code)
    WHERE publication_year BETWEEN 2010 AND 2025
    GROUP BY country_code, country_name, publication_year)
SELECT dense_rank() OVER (ORDER BY last_year_works DESC, country_name)::INT AS position, *
FROM series QUALIFY position <= 8"""

OPEN_ACCESS_BY_YEAR = f"""
SELECT publication_year::BIGINT AS year, count(country_name) AS region_works,
       count(country_name) FILTER (is_open_access) AS region_open_access, count(*) AS all_works,
       count(*) FILTER (is_open_access) AS all_open_access,
       region_open_access / nullif(region_works, 0) AS region_share,
       all_open_access / all_works AS world_share
FROM ({WORK_COUNTRIES}) LEFT JOIN reporting_countries USING (country_code)
WHERE publication_year BETWEEN 2010 AND 2025
GROUP BY 1"""

LATEST_YEAR_SCATTER = f"""
SELECT rank() OVER (PARTITION BY year ORDER BY polymer_works DESC)::INT AS position, year,
       country_code, polymer_works, polymer_facilities, polymer_co2_tonnes, chemical_co2_tonnes,
       sdg_tagged_share, polymer_works > 0 AND ifnull(polymer_co2_tonnes, 0) > 0 AS plotted
FROM ({RESEARCH_VS_EMISSIONS}) QUALIFY year = max(year) OVER ()"""

TOPIC_SHIFT = f"""
SELECT row_number() OVER (ORDER BY change DESC, topic_name NULLS LAST)::INT AS position, *
FROM (SELECT *, (share::DECIMAL(9, 4) - share_before::DECIMAL(9, 4))::DOUBLE AS change
      FROM (SELECT topic_name,
                   ifnull(max(works) FILTER (publication_year = 2015), 0) AS works_before,
                   ifnull(max(share_of_year) FILTER (publication_year = 2015), 0) AS share_before,
                   ifnull(max(works) FILTER (publication_year = 2025), 0) AS works,
                   ifnull(max(share_of_year) FILTER (publication_year = 2025), 0) AS share
            FROM ({TOPIC_TRENDS}) GROUP BY 1))
WHERE share_before >= 0.02 OR share >= 0.02"""

EMISSIONS_BY_YEAR = f"""
SELECT reporting_year AS year, ifnull(sum(COLUMNS('_co2_tonnes')), 0),
       sum(polymer_facilities)::BIGINT AS polymer_facilities, count(country_code) AS countries
FROM ({CHEMICAL_SECTOR_BY_COUNTRY_YEAR}) GROUP BY 1"""

LIKE_FOR_LIKE_CO2 = f"""
WITH sector AS ({CHEMICAL_SECTOR_BY_COUNTRY_YEAR})
SELECT base.reporting_year AS base_year, latest.reporting_year AS year, count(*) AS countries,
       sum(base.chemical_co2_tonnes) AS before_tonnes,
       sum(latest.chemical_co2_tonnes) AS after_tonnes, after_tonnes / before_tonnes - 1 AS change
FROM sector base JOIN sector latest USING (country_code)
WHERE base.reporting_year = 2019 AND latest.reporting_year != 2019
  AND latest.reporting_year = (SELECT max(reporting_year) FROM sector)
  AND base.chemical_co2_tonnes != 0 AND latest.chemical_co2_tonnes != 0
GROUP BY 1, 2 HAVING before_tonnes != 0"""

COVERAGE_BY_NAME = f"""
SELECT row_number() OVER (ORDER BY country_name, reporting_year)::INT AS position, country_code,
       country_name, reporting_year AS year, facilities, status
FROM ({REPORTING_COVERAGE}) JOIN reporting_countries USING (country_code)"""

COVERAGE_GAP_SPANS = f"""
WITH pieces AS (
    SELECT country_name, status, year,
           CASE WHEN lag(year) OVER years IS DISTINCT FROM year - 1 THEN ', ' || year
                WHEN lead(year) OVER years IS DISTINCT FROM year + 1 THEN '–' || year END AS piece
    FROM ({COVERAGE_BY_NAME}) WHERE status IN ('missing', 'left')
    WINDOW years AS (PARTITION BY country_name, status ORDER BY year))
SELECT country_name,
       ifnull(string_agg(piece, '' ORDER BY year) FILTER (status = 'missing'), '')[3:]
           AS missing_years,
       ifnull(string_agg(piece, '' ORDER BY year) FILTER (status = 'left'), '')[3:] AS left_years
FROM pieces GROUP BY 1"""

# Selects every headline findings column except the generated sentence.
FINDING_FIGURES = f"""
WITH access AS ({OPEN_ACCESS_BY_YEAR})
SELECT *, if(value_after >= value_before, 'up', 'down') AS direction
FROM (SELECT 'volume' AS finding, NULL::VARCHAR AS subject, works_base_year::DOUBLE AS value_before,
             works_last_year::DOUBLE AS value_after, works_last_year / works_base_year - 1 AS figure
      FROM ({REPORT_OVERVIEW}) WHERE least(works_base_year, works_last_year) > 0
      UNION ALL
      SELECT 'open access', NULL, (SELECT region_share FROM access WHERE year = 2010), region_share,
             region_share
      FROM access WHERE year = 2025
      UNION ALL
      SELECT 'topic', topic_name, share_before, share, change
      FROM ({TOPIC_SHIFT}) WHERE position = 1 AND change > 0
      UNION ALL
      SELECT 'emissions', NULL, before_tonnes, after_tonnes, change FROM ({LIKE_FOR_LIKE_CO2}))
WHERE value_before IS NOT NULL AND value_after IS NOT NULL"""

_HAS_EMISSIONS = f"""NOT EXISTS (
    FROM ({CHEMICAL_SECTOR_BY_COUNTRY_YEAR}) WHERE country_code IS NULL)"""

_SECTIONS = {
    "report_overview": REPORT_OVERVIEW,
    "top_countries": TOP_COUNTRIES,
    "open_access_by_year": OPEN_ACCESS_BY_YEAR,
    "latest_year_scatter": f"FROM ({LATEST_YEAR_SCATTER}) WHERE {_HAS_EMISSIONS}",
    "topic_shift": TOPIC_SHIFT,
    "emissions_by_year": f"FROM ({EMISSIONS_BY_YEAR}) WHERE {_HAS_EMISSIONS}",
    "like_for_like_co2": f"FROM ({LIKE_FOR_LIKE_CO2}) WHERE {_HAS_EMISSIONS}",
    "coverage_by_name": COVERAGE_BY_NAME,
    "coverage_gap_spans": COVERAGE_GAP_SPANS,
    "headline_findings": f"""
        FROM ({FINDING_FIGURES}) WHERE finding != 'emissions' OR {_HAS_EMISSIONS}""",
}

REPORT_BUILD = " UNION ALL ".join(
    f"SELECT '{name}' AS section, count(*) AS row_count FROM ({section_sql})"
    for name, section_sql in _SECTIONS.items()
)

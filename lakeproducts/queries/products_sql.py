"""DuckDB SQL for the staging views and data products."""


def rounded_share_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio rounded half up to four decimals, using exact integer arithmetic."""
    return (
        f"((20000 * ({numerator}) + ({denominator})) // (2 * ({denominator})) / 10000)"
    )


def rounded_mean_sql(column: str) -> str:
    """Return SQL for a mean rounded half up to four decimals, using exact integer arithmetic."""
    total = f"sum(round({column} * 1e12)::HUGEINT)"
    denominator = f"nullif(count({column}), 0)::HUGEINT * 1000000000000"
    return f"sign({total}) * {rounded_share_sql(f'abs({total})', denominator)}"


def countable(works: str = "works") -> str:
    """Return a subquery that filters the `works` relation to rows eligible for product metrics."""
    return f"""(
    SELECT * FROM {works}
    WHERE is_retracted IS NOT TRUE AND is_xpac IS NOT TRUE AND publication_year <= 2026)"""


def work_countries_sql(works: str = "works") -> str:
    """Return SQL that explodes the `works` relation to one row per countable work and country."""
    return f"""
    SELECT DISTINCT id AS work_id, country_code, publication_year, is_oa IS TRUE AS is_open_access,
           coalesce(len(sdg_ids), 0) > 0 AS has_sdg, coalesce(cited_by_count, 0) AS cited_by_count,
           fwci
    FROM (SELECT *, unnest(country_codes) AS country_code FROM {countable(works)})
    WHERE country_code IS NOT NULL"""


def by_country_year(works: str = "works") -> str:
    """Return SQL for research metrics per country and year from the `works` relation."""
    return f"""
    SELECT country_code, publication_year::BIGINT AS publication_year, count(*) AS works,
           count(*) FILTER (is_open_access) AS open_access_works,
           {rounded_share_sql("open_access_works", "count(*)")} AS open_access_share,
           count(*) FILTER (has_sdg) AS sdg_tagged_works,
           {rounded_share_sql("sdg_tagged_works", "count(*)")} AS sdg_tagged_share,
           sum(cited_by_count)::BIGINT AS citations, {rounded_mean_sql("fwci")} AS mean_fwci
    FROM ({work_countries_sql(works)})
    GROUP BY 1, 2"""


def reporting_coverage_sql(history: str = "air_releases") -> str:
    """Return SQL for reporting coverage per country and year from the `history` relation."""
    return f"""
    WITH listed AS (
        SELECT country_code, reporting_year, facility_id
        FROM {history} JOIN reporting_countries USING (country_name)
        WHERE valid_to_version IS NULL),
    grid AS (
        SELECT country_code, min(reporting_year) AS first_year,
               unnest((SELECT list(DISTINCT reporting_year) FROM listed)) AS year
        FROM listed GROUP BY 1)
    SELECT grid.country_code, year::BIGINT AS reporting_year,
           (SELECT count(DISTINCT facility_id) FROM listed
            WHERE listed.country_code = grid.country_code AND listed.reporting_year = year
           ) AS facilities,
           CASE WHEN (grid.country_code, year)
                     IN (SELECT (country_code, reporting_year) FROM listed) THEN 'reported'
                WHEN year < first_year THEN 'not yet reporting'
                WHEN year > last_reporting_year THEN 'left'
                ELSE 'missing' END AS status
    FROM grid LEFT JOIN reporting_exits USING (country_code)"""


def chemical_sector_sql(history: str = "air_releases") -> str:
    """Return SQL for chemical sector metrics per country and year from the `history` relation."""
    return f"""
    SELECT country_code, reporting_year::BIGINT AS reporting_year,
           count(DISTINCT facility_id) AS chemical_facilities,
           count(DISTINCT facility_id) FILTER (polymer) AS polymer_facilities,
           sum(tonnes) FILTER (co2) AS chemical_co2_tonnes,
           sum(tonnes) FILTER (co2 AND polymer) AS polymer_co2_tonnes,
           sum(tonnes) FILTER (nmvoc AND polymer) AS polymer_nmvoc_tonnes,
           count(*) - count(tonnes) AS confidential_values
    FROM (SELECT *, releases_kg / 1000 AS tonnes, annex_activity = '4(a)(viii)' AS polymer,
                 pollutant = 'Carbon dioxide (CO2)' AS co2,
                 pollutant = 'Non-methane volatile organic compounds (NMVOC)' AS nmvoc
          FROM {history} LEFT JOIN reporting_countries USING (country_name)
          WHERE valid_to_version IS NULL AND sector_code = '4')
    GROUP BY 1, 2"""


def research_vs_emissions_sql(
    works: str = "works", history: str = "air_releases"
) -> str:
    """Return SQL that joins research metrics from `works` to emissions from `history`."""
    return f"""
    SELECT plants.country_code, reporting_year AS year, ifnull(papers.works, 0) AS polymer_works,
           sdg_tagged_share, open_access_share, polymer_facilities, polymer_co2_tonnes,
           chemical_facilities, chemical_co2_tonnes
    FROM ({by_country_year(works)}) papers
    RIGHT JOIN ({chemical_sector_sql(history)}) plants
        ON papers.country_code = plants.country_code AND publication_year = reporting_year"""


STAGED_WORKS = """
SELECT id AS work_id, doi, title, publication_date, publication_year, type AS work_type, language,
       is_retracted IS TRUE AS is_retracted, is_xpac IS TRUE AS is_xpac, topic_id, topic_name,
       topic_score, is_oa IS TRUE AS is_open_access, oa_status,
       ifnull(cited_by_count, 0) AS cited_by_count, fwci, sdg_ids,
       (len(sdg_ids) > 0) IS TRUE AS has_sdg, country_codes, institution_ids,
       (publication_date > DATE '2026-10-06') IS TRUE AS is_future_dated,
       (publication_year > 2026) IS TRUE AS is_beyond_current_year, updated_date, source
FROM works"""

WORK_COUNTRIES = work_countries_sql()

CURRENT_AIR_RELEASES = """
SELECT facility_id, reporting_year, pollutant, country_code, country_name, sector_code,
       annex_activity, releases_kg, releases_kg / 1000 AS releases_tonnes, confidentiality_reason,
       (sector_code = '4') IS TRUE AS is_chemical_industry,
       (annex_activity = '4(a)(viii)') IS TRUE AS is_polymer_production, valid_from_version
FROM air_releases LEFT JOIN reporting_countries USING (country_name)
WHERE valid_to_version IS NULL"""

WORKS_BY_COUNTRY_YEAR = by_country_year()

TOPIC_TRENDS = f"""
SELECT *,
       {rounded_share_sql("works", "sum(works) OVER (PARTITION BY publication_year)")} AS share_of_year
FROM (SELECT topic_id, max(topic_name) AS topic_name, publication_year::BIGINT AS publication_year,
             count(*) AS works
      FROM {countable()} WHERE topic_id IS NOT NULL GROUP BY ALL)"""

CHEMICAL_SECTOR_BY_COUNTRY_YEAR = chemical_sector_sql()

AIR_RELEASE_REVISIONS = """
SELECT facility_id, reporting_year::BIGINT AS reporting_year, pollutant,
       valid_from_version::BIGINT AS from_version, valid_to_version::BIGINT AS revised_in_version,
       releases_kg AS previous_releases_kg, revised_releases_kg,
       ifnull(outcome, 'withdrawn') AS change_type
FROM air_releases
LEFT JOIN (SELECT facility_id, reporting_year, pollutant, valid_from_version AS valid_to_version,
                  releases_kg AS revised_releases_kg, 'revised' AS outcome
           FROM air_releases) USING (facility_id, reporting_year, pollutant, valid_to_version)
WHERE valid_to_version IS NOT NULL"""

REPORTING_COVERAGE = reporting_coverage_sql()

RESEARCH_VS_EMISSIONS = research_vs_emissions_sql()

ALL_PRODUCTS = f"""
works_by_country_year AS ({WORKS_BY_COUNTRY_YEAR}),
topic_trends AS ({TOPIC_TRENDS}),
chemical_sector_by_country_year AS ({CHEMICAL_SECTOR_BY_COUNTRY_YEAR}),
air_release_revisions AS ({AIR_RELEASE_REVISIONS}),
reporting_coverage AS ({REPORTING_COVERAGE}),
research_vs_emissions AS ({RESEARCH_VS_EMISSIONS})"""

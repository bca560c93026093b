"""DuckDB SQL for the register's release loads and history queries."""

from lakeproducts.queries.products_sql import (
    AIR_RELEASE_REVISIONS,
    reporting_coverage_sql,
)

_KEY = "facility_id, reporting_year, pollutant"
_TRACKED_COLUMNS = (
    "country_name",
    "sector_code",
    "sector_name",
    "annex_activity",
    "releases_kg",
    "confidentiality_reason",
)
_VALUE_COLUMNS = ", ".join(_TRACKED_COLUMNS)
_LANDING_COLUMNS = f"{_KEY}, {_VALUE_COLUMNS}"

# Shared CTEs that parse release folder names, cast and validate rows, and flag valid releases.
_RELEASE_CTES = rf"""
folders AS (
    SELECT release_folder, count(*) AS row_count,
           regexp_full_match(release_folder, 'reg_t_\d{{4}}-\d{{4}}_v\d{{2,3}}_r\d\d')
               AS is_tabular,
           if(is_tabular, release_folder[7:10], NULL)::INT AS first_year,
           if(is_tabular, release_folder[12:15], NULL)::INT AS last_year,
           if(is_tabular, release_folder[18:-5], NULL)::INT AS version
    FROM release_rows GROUP BY 1),
stripped AS (
    SELECT release_folder, (target_release = 'AIR') IS TRUE AS to_air,
           nullif(regexp_replace(COLUMNS(* EXCLUDE (release_folder, target_release)),
                                 '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
    FROM release_rows SEMI JOIN (FROM folders WHERE is_tabular) USING (release_folder)),
typed AS (
    SELECT release_folder, to_air, facility_inspire_id AS facility_id, pollutant, country_name,
           stripped.reporting_year AS year_text, releases AS value_text,
           try_cast(year_text AS INT) AS reporting_year,
           try_cast(releases AS DOUBLE) AS releases_kg,
           eprtr_sector_code AS sector_code, eprtr_sector_name AS sector_name,
           eprtr_annex_i_main_activity AS annex_activity, confidentiality_reason,
           CASE WHEN facility_id || year_text || pollutant IS NULL THEN 'missing key'
                WHEN NOT regexp_full_match(year_text, '\d{{1,9}}') THEN 'bad year'
                WHEN NOT regexp_full_match(releases, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     OR (releases IS NOT NULL AND isfinite(releases_kg) IS NOT TRUE)
                     THEN 'bad value' END AS fault
    FROM stripped),
readable AS (SELECT DISTINCT release_folder, {_LANDING_COLUMNS} FROM typed WHERE to_air AND fault IS NULL),
conflicts AS (SELECT release_folder, {_KEY} FROM readable GROUP BY ALL HAVING count(*) > 1),
releases AS (
    SELECT DISTINCT ON (version) version, release_folder,
           release_folder NOT IN (SELECT release_folder FROM conflicts UNION ALL
                                  SELECT release_folder FROM typed WHERE to_air AND fault NOTNULL
                                 ) AS is_sound
    FROM folders WHERE is_tabular ORDER BY version, release_folder),
newest AS (FROM releases ORDER BY version DESC LIMIT 1),
landed AS (
    SELECT version, {_LANDING_COLUMNS} FROM readable JOIN newest USING (release_folder) WHERE is_sound)"""


def _history_after_releases_sql(releases_cte: str) -> str:
    """Build SQL for the SCD Type 2 history after applying valid, newer releases in `releases_cte`.

    A key gets a change event at each applied version where its set of values differs from the
    previous set. An event inserts the release's row, and each row is closed at its key's next event.
    """
    return f"""
    WITH {_RELEASE_CTES},
    steps AS (
        SELECT version, release_folder, lag(version, 1, 16) OVER (ORDER BY version) AS previous
        FROM {releases_cte} WHERE is_sound AND version > 16),
    offered AS (SELECT version, {_LANDING_COLUMNS} FROM readable JOIN steps USING (release_folder)),
    earlier AS (
        SELECT steps.version, {_LANDING_COLUMNS}
        FROM (FROM offered
              UNION ALL
              SELECT 16, {_LANDING_COLUMNS} FROM air_releases WHERE valid_to_version IS NULL) state
        JOIN steps ON steps.previous = state.version),
    events AS (
        SELECT DISTINCT version, ({_KEY}) AS key
        FROM ((FROM offered EXCEPT FROM earlier) UNION ALL (FROM earlier EXCEPT FROM offered)))
    SELECT {_LANDING_COLUMNS}, valid_from_version,
           ifnull(valid_to_version,
                  (SELECT min(version) FROM events WHERE key = ({_KEY}))) AS valid_to_version
    FROM air_releases
    UNION ALL
    SELECT {_LANDING_COLUMNS}, version,
           (SELECT min(version) FROM events WHERE key = ({_KEY}) AND version > offered.version)
    FROM offered
    WHERE EXISTS (FROM events WHERE key = ({_KEY}) AND version = offered.version)"""


RELEASE_DISCOVERY = f"""
WITH {_RELEASE_CTES}
SELECT *, is_newest AND version > 16 AS needs_load
FROM (SELECT *, release_folder = (SELECT release_folder FROM newest) AS is_newest FROM folders)"""

RELEASE_FAULTS = f"""
WITH {_RELEASE_CTES}
SELECT release_folder, ifnull(fault, 'conflict') AS fault, facility_id,
       year_text AS reporting_year, pollutant, value_text AS releases
FROM typed LEFT JOIN (SELECT *, true AS clashes FROM conflicts) USING (release_folder, {_KEY})
WHERE to_air AND (typed.fault IS NOT NULL OR clashes)"""

RELEASE_LANDING_COUNTS = f"""
WITH {_RELEASE_CTES},
counted AS (
    SELECT release_folder AS name, count(*) AS rows_read,
           count(*) FILTER (NOT to_air) AS other_media,
           count(fault) FILTER (to_air) AS unreadable
    FROM typed GROUP BY 1)
SELECT name AS release_folder, rows_read, other_media, unreadable,
       rows_read - other_media - unreadable - distinct_rows AS repeats, distinct_rows,
       conflicting_keys, unreadable + conflicting_keys = 0 AS accepted
FROM (SELECT *, (SELECT count(*) FROM readable WHERE release_folder = name) AS distinct_rows,
             (SELECT count(*) FROM conflicts WHERE release_folder = name) AS conflicting_keys
      FROM counted)"""

RELEASE_LANDING = f"WITH {_RELEASE_CTES} SELECT {_LANDING_COLUMNS} FROM landed"

RELEASE_FIRST_LOAD = f"""
WITH {_RELEASE_CTES}
SELECT {_LANDING_COLUMNS}, version AS valid_from_version, NULL::INT AS valid_to_version FROM landed"""

SECTOR_SAMPLE = f"""
SELECT *, TIMESTAMP '2026-10-06' AS loaded_at FROM ({RELEASE_FIRST_LOAD}) WHERE sector_code = '4'"""

RELEASE_LOAD = _history_after_releases_sql("newest")

ALL_RELEASES_APPLIED = _history_after_releases_sql("releases")

RELEASE_REPLAY = f"""
WITH final AS ({ALL_RELEASES_APPLIED}), {_RELEASE_CTES}
SELECT version, is_sound AS applied,
       (SELECT count(*) FROM final WHERE valid_to_version = version) AS closed,
       (SELECT count(*) FROM final WHERE valid_from_version = version) AS inserted,
       (SELECT count(*) FROM final
        WHERE valid_from_version <= version AND ifnull(valid_to_version > version, true)
       ) AS current_rows,
       (SELECT count(*) FROM final WHERE valid_from_version <= version) AS history_rows
FROM releases WHERE version > 16"""

RELEASE_LOAD_RESTART = f"""
WITH final AS ({RELEASE_LOAD}), {_RELEASE_CTES},
facts AS (
    SELECT count(*) - count(valid_to_version) AS current_rows, count(*) AS history_rows,
           count(valid_to_version) - (SELECT count(valid_to_version) FROM air_releases) AS closed,
           count(*) - (SELECT count(*) FROM air_releases) AS inserted,
           (SELECT version FROM newest) AS version, (SELECT is_sound FROM newest) AS is_sound,
           (SELECT count(*) FROM landed) AS release_rows, unnest([1, 2, 3]) AS attempt
    FROM final)
SELECT attempt, version > 16 AND NOT (attempt = 3 AND succeeds) AS found_release,
       if(attempt > 1 AND succeeds, version, 16) AS stored_version,
       if(attempt = 1, closed, 0) AS closed, if(attempt = 1, inserted, 0) AS inserted,
       current_rows, history_rows
FROM (SELECT *, version > 16 AND is_sound AND release_rows = current_rows AS succeeds FROM facts)"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(bool_or(held.{name} IS DISTINCT FROM landed.{name}), '{name}', NULL)"
    for name in _TRACKED_COLUMNS
)

RELEASE_DIFF = f"""
WITH {_RELEASE_CTES}
SELECT {_KEY}, change, if(change = 'changed', differing, []) AS changed_columns, current_kg,
       incoming_kg
FROM (SELECT {_KEY},
             CASE WHEN count(valid_from_version) = 0 THEN 'new'
                  WHEN count(version) = 0 THEN 'withdrawn' ELSE 'changed' END AS change,
             [name FOR name IN [{_CHANGED_COLUMN_EXPRS}] IF name IS NOT NULL] AS differing,
             max(held.releases_kg) AS current_kg, max(landed.releases_kg) AS incoming_kg
      FROM (FROM air_releases WHERE valid_to_version IS NULL) held FULL JOIN landed USING ({_KEY})
      GROUP BY 1, 2, 3)
WHERE (change != 'changed' OR len(differing) > 0) AND (SELECT is_sound FROM newest)"""

COVERAGE_CHANGES = f"""
WITH final AS ({RELEASE_LOAD})
SELECT country_code, reporting_year, a.status AS status_before, b.status AS status_after,
       a.facilities AS facilities_before, b.facilities AS facilities_after
FROM ({reporting_coverage_sql()}) a FULL JOIN ({reporting_coverage_sql("final")}) b USING (country_code, reporting_year)
WHERE a.status IS DISTINCT FROM b.status"""

AIR_RELEASES_AS_OF = """
SELECT * EXCLUDE (loaded_at) FROM air_releases
WHERE valid_from_version <= 15 AND ifnull(valid_to_version > 15, true)"""

EMISSIONS_RESTATEMENT = """
WITH versions AS (
    SELECT version, lag(version) OVER (ORDER BY version) AS previous_version
    FROM (SELECT valid_from_version AS version FROM air_releases
          UNION SELECT valid_to_version FROM air_releases WHERE valid_to_version IS NOT NULL)),
stated AS (
    SELECT version, reporting_year, count(DISTINCT facility_id) AS facilities,
           sum(releases_kg / 1000) AS co2_tonnes, previous_version
    FROM air_releases
    JOIN versions ON valid_from_version <= version AND ifnull(valid_to_version > version, true)
    WHERE sector_code = '4' AND pollutant = 'Carbon dioxide (CO2)'
    GROUP BY ALL)
SELECT stated.*, earlier.co2_tonnes AS previous_co2_tonnes
FROM stated LEFT JOIN stated earlier
    ON earlier.version = stated.previous_version
    AND earlier.reporting_year = stated.reporting_year"""

REVISION_SUMMARY = f"""
SELECT revised_in_version, pollutant, count(*) FILTER (kind = 'restated') AS restated,
       count(*) FILTER (kind = 'reclassified') AS reclassified,
       count(*) FILTER (kind = 'withheld') AS withheld,
       count(*) FILTER (kind = 'disclosed') AS disclosed,
       count(*) FILTER (kind = 'withdrawn') AS withdrawn,
       ifnull(sum(moved) FILTER (moved > 0), 0) AS tonnes_added,
       ifnull(-sum(moved) FILTER (moved < 0), 0) AS tonnes_removed
FROM (SELECT *, previous_releases_kg / 1000 AS old, revised_releases_kg / 1000 AS new,
             CASE WHEN change_type = 'withdrawn' THEN 'withdrawn'
                  WHEN old IS NOT DISTINCT FROM new THEN 'reclassified'
                  WHEN new IS NULL THEN 'withheld' WHEN old IS NULL THEN 'disclosed'
                  ELSE 'restated' END AS kind,
             if(kind = 'withdrawn', 0, new) - old AS moved
      FROM ({AIR_RELEASE_REVISIONS}))
GROUP BY 1, 2"""

RELEASE_OUTLIERS = """
SELECT facility_id, pollutant, reporting_year, releases_kg,
       median(releases_kg) OVER series AS median_kg, releases_kg / median_kg AS ratio,
       if(ratio > 1, 'high', 'low') AS direction, count(*) OVER series AS series_rows
FROM air_releases WHERE valid_to_version IS NULL AND releases_kg > 0
WINDOW series AS (PARTITION BY facility_id, pollutant)
QUALIFY series_rows >= 5 AND ratio NOT BETWEEN 0.01 AND 100"""

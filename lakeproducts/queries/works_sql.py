"""DuckDB SQL for the works loads. A recursive CTE applies the feed one day at a time."""

from lakeproducts.queries.products_sql import by_country_year, countable

_PENDING_FILTER = "partition_date > '2026-06-24' AND partition_date <= '2026-09-23'"
_IN_SCOPE_FILTER = (
    "(primary_topic.subfield.id = 'https://works.example/subfields/2507') IS TRUE"
)

_TOPIC_COLUMNS = """primary_topic.id AS topic_id, primary_topic.display_name AS topic_name,
       primary_topic.score::DOUBLE AS topic_score"""
_SDG_IDS_EXPR = "[goal.id FOR goal IN sustainable_development_goals]"
_IMPACT_COLUMNS = "open_access.is_oa AS is_oa, open_access.oa_status AS oa_status, cited_by_count, fwci"


def _distinct_institution_values_sql(field: str, predicate: str) -> str:
    """Build SQL for distinct institution `field` values matching `predicate`, in first-seen order."""
    values_sql = f"[i.{field} FOR i IN flatten([a.institutions FOR a IN authorships])]"
    return f"""list_transform([{values_sql}], lambda found:
        list_filter(found, lambda value, nth: {predicate} AND list_position(found, value) = nth))[1]"""


def _flatten_snapshot_sql(partition_filter: str) -> str:
    return f"""
    SELECT id, doi, title, publication_date, publication_year, type, language, is_retracted,
           is_xpac IS TRUE AS is_xpac, {_TOPIC_COLUMNS}, {_SDG_IDS_EXPR} AS sdg_ids, {_IMPACT_COLUMNS},
           {_distinct_institution_values_sql("id", "value IS NOT NULL")} AS institution_ids,
           {_distinct_institution_values_sql("country_code", "value IS NOT NULL")} AS country_codes,
           created_date, updated_date, 'snapshot' AS source, {_IN_SCOPE_FILTER} AS in_scope
    FROM snapshot_works WHERE {partition_filter}"""


def _latest_per_key_sql(source_sql: str, key: str = "id") -> str:
    return f"""
    SELECT DISTINCT ON ({key}) * FROM ({source_sql}) ORDER BY {key}, updated_date DESC NULLS LAST"""


def _upsert_sql(target_sql: str, source_sql: str) -> str:
    return f"""
    WITH held AS ({target_sql}),
    taken AS (
        SELECT offer.* FROM ({source_sql}) offer LEFT JOIN held USING (id)
        WHERE held.source IS NULL OR offer.updated_date > held.updated_date)
    SELECT * FROM held ANTI JOIN taken USING (id) UNION ALL BY NAME SELECT * FROM taken"""


def _snapshot_load_sql(target_sql: str, watermark: str) -> str:
    partition_filter = (
        f"partition_date > '{watermark}' AND partition_date <= '2026-09-23'"
    )
    return f"""
    WITH changed AS ({_latest_per_key_sql(_flatten_snapshot_sql(partition_filter))})
    SELECT * FROM ({_upsert_sql(target_sql, "SELECT * EXCLUDE (in_scope) FROM changed")})
    WHERE id NOT IN (SELECT id FROM changed WHERE NOT in_scope)
      AND id NOT IN (SELECT work_id FROM deleted_works WHERE deleted_date > '{watermark}')"""


_STORED_WORKS = "SELECT * EXCLUDE (loaded_at) FROM works"

FEED_LANDING = f"""
SELECT id, doi, title, publication_date, publication_year, type, language, is_retracted, is_xpac,
       {_TOPIC_COLUMNS}, ifnull({_SDG_IDS_EXPR}, []) AS sdg_ids, {_IMPACT_COLUMNS},
       ifnull({_distinct_institution_values_sql("id", "value != ''")}, []) AS institution_ids,
       ifnull({_distinct_institution_values_sql("country_code", "value != ''")}, []) AS country_codes,
       strftime(nullif(created_date, '')::TIMESTAMP, '%Y-%m-%dT%H:%M:%S.%f') AS created_date,
       strftime(nullif(updated_date, '')::TIMESTAMP, '%Y-%m-%dT%H:%M:%S.%f') AS updated_date,
       fetch_date
FROM feed_records"""

_TYPED_FEED = f"""
SELECT * REPLACE (nullif(publication_date, '')::DATE AS publication_date,
                  is_xpac IS TRUE AS is_xpac, created_date::TIMESTAMP AS created_date,
                  updated_date::TIMESTAMP AS updated_date), 'api' AS source
FROM ({FEED_LANDING})"""

_TODAYS_FEED = _latest_per_key_sql(
    f"SELECT * EXCLUDE (fetch_date) FROM ({_TYPED_FEED}) WHERE fetch_date = '2026-10-06'"
)

# `state` has one row per fetch day and feed id, tracking that id's state after the day's upsert.
DAILY_UPSERT_CTES = f"""
WITH RECURSIVE daily AS (
    SELECT *, dense_rank() OVER (ORDER BY fetch_date) AS day
    FROM ({_latest_per_key_sql(_TYPED_FEED, "id, fetch_date")})),
state(day, id, is_held, version, taken_on, action) AS (
    SELECT 0::BIGINT, id, source IS NOT NULL, updated_date, NULL::BIGINT, NULL::VARCHAR
    FROM (SELECT DISTINCT id FROM daily) LEFT JOIN works USING (id)
    UNION ALL
    SELECT day, id, is_held OR outcome IS NOT NULL,
           if(outcome IN ('insert', 'update'), offered, version),
           if(outcome IN ('insert', 'update'), day, taken_on), outcome
    FROM (SELECT state.day + 1 AS day, state.id, is_held, version, taken_on,
                 daily.updated_date AS offered,
                 CASE WHEN daily.id IS NULL THEN NULL WHEN NOT is_held THEN 'insert'
                      WHEN daily.updated_date > version THEN 'update' ELSE 'keep' END AS outcome
          FROM state LEFT JOIN daily ON daily.id = state.id AND daily.day = state.day + 1
          WHERE state.day < (SELECT max(day) FROM daily)))"""

ALL_FETCHES_APPLIED = f"""{DAILY_UPSERT_CTES},
taken AS (
    SELECT * EXCLUDE (fetch_date, day) FROM daily
    SEMI JOIN (SELECT id, max(taken_on) AS day FROM state GROUP BY id) USING (id, day))
{_STORED_WORKS} ANTI JOIN taken USING (id) UNION ALL BY NAME SELECT * FROM taken"""

FEED_CATCH_UP = f"""{DAILY_UPSERT_CTES}
SELECT fetch_date, records, count(*) FILTER (action = 'insert') AS inserted,
       count(*) FILTER (action = 'update') AS updated,
       count(*) FILTER (action = 'keep') AS unchanged,
       count(*) FILTER (is_held)
           + (SELECT count(*) FROM works ANTI JOIN daily USING (id)) AS table_rows
FROM state
JOIN (SELECT fetch_date, count(*) AS records, rank() OVER (ORDER BY fetch_date) AS day
      FROM feed_records GROUP BY 1) USING (day)
GROUP BY 1, 2"""

SNAPSHOT_LOAD = _snapshot_load_sql(_STORED_WORKS, "2026-06-24")

DAILY_FEED_LOAD = _upsert_sql(_STORED_WORKS, _TODAYS_FEED)

WORKS_REBUILD = _upsert_sql(
    _snapshot_load_sql(f"{_STORED_WORKS} WHERE false", "2000-01-01"), _TODAYS_FEED
)

REFRESHED_WORKS = _upsert_sql(SNAPSHOT_LOAD, _TODAYS_FEED)

SNAPSHOT_LOAD_RESTART = f"""
WITH loaded AS ({SNAPSHOT_LOAD})
SELECT 1 AS attempt, true AS found_release, '2026-06-24' AS watermark,
       count(*) - count(works.id) AS inserted,
       count(works.id = loaded.id)
           FILTER (works.updated_date IS DISTINCT FROM loaded.updated_date) AS updated,
       count(*) - count(loaded.id) AS removed, count(loaded.id) AS table_rows
FROM works FULL JOIN loaded ON works.id = loaded.id
UNION ALL SELECT 2, true, '2026-09-23', 0, 0, 0, count(*) FROM loaded
UNION ALL SELECT 3, false, '2026-09-23', 0, 0, 0, count(*) FROM loaded"""

APPLY_DELETIONS = """
SELECT id, source, publication_year, max(deleted_date) AS deleted_date
FROM works JOIN deleted_works ON id = work_id AND deleted_date > '2026-06-24'
GROUP BY ALL"""

PENDING_PARTITIONS = f"""
SELECT partition_date, count(*) AS row_count, count(*) FILTER ({_IN_SCOPE_FILTER}) AS in_scope_rows
FROM snapshot_works WHERE {_PENDING_FILTER} GROUP BY 1"""

SNAPSHOT_CHANGES = f"""
SELECT * FROM ({_flatten_snapshot_sql(_PENDING_FILTER)}) changed
WHERE in_scope OR EXISTS (SELECT 1 FROM works WHERE works.id = changed.id)"""

SNAPSHOT_MERGE_PREVIEW = f"""
SELECT id, CASE WHEN NOT in_scope THEN 'delete' WHEN works.source IS NULL THEN 'insert'
                WHEN changed.updated_date > works.updated_date THEN 'update'
                ELSE 'keep' END AS action,
       changed.updated_date AS incoming_updated_date, works.updated_date AS stored_updated_date,
       works.source AS stored_source
FROM ({_latest_per_key_sql(_flatten_snapshot_sql(_PENDING_FILTER))}) changed LEFT JOIN works USING (id)
WHERE in_scope OR works.source IS NOT NULL"""

_LATEST_SNAPSHOT_WORKS = _latest_per_key_sql(
    _flatten_snapshot_sql("partition_date <= '2026-09-23'")
)

SNAPSHOT_RECONCILIATION = f"""
SELECT CASE WHEN ours.id IS NULL THEN 'not stored' WHEN theirs.id IS NULL THEN 'not in snapshot'
            WHEN NOT in_scope THEN 'out of scope'
            WHEN ours.updated_date < theirs.updated_date THEN 'stale'
            WHEN ours.updated_date > theirs.updated_date THEN 'ahead'
            WHEN ours.updated_date = theirs.updated_date THEN 'equal'
            ELSE 'undated' END AS finding,
       ifnull(ours.source, 'none') AS source, ifnull(ours.is_xpac, theirs.is_xpac) AS is_xpac,
       count(*) AS works
FROM works ours FULL JOIN ({_LATEST_SNAPSHOT_WORKS}) theirs ON ours.id = theirs.id
WHERE in_scope OR ours.id IS NOT NULL
GROUP BY 1, 2, 3"""

RETURNED_WORKS = f"""
SELECT id, max(deleted_date) AS deleted_date, updated_date
FROM ({_LATEST_SNAPSHOT_WORKS}) JOIN deleted_works ON id = work_id AND deleted_date > '2000-01-01'
WHERE in_scope
GROUP BY ALL HAVING strftime(updated_date, '%Y-%m-%d') > max(deleted_date)"""

COUNTRY_YEAR_CHANGES = f"""
WITH loaded AS ({SNAPSHOT_LOAD})
SELECT country_code, publication_year,
       CASE WHEN a.works IS NULL THEN 'added' WHEN b.works IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       a.works AS works_before, b.works AS works_after,
       a.open_access_works AS open_access_works_before,
       b.open_access_works AS open_access_works_after,
       a.citations AS citations_before, b.citations AS citations_after
FROM ({by_country_year()}) a
FULL JOIN ({by_country_year("loaded")}) b USING (country_code, publication_year)
WHERE (a.works, a.open_access_works, a.citations)
      IS DISTINCT FROM (b.works, b.open_access_works, b.citations)"""

TOPIC_RECONCILIATION = f"""
WITH loaded AS ({SNAPSHOT_LOAD})
SELECT publication_year::BIGINT AS publication_year, sum(now)::BIGINT AS expected,
       sum(published)::BIGINT AS actual
FROM (SELECT publication_year, topic_id, 1 AS now, NULL AS published FROM {countable("loaded")}
      UNION ALL SELECT publication_year, topic_id, NULL, 1 FROM {countable()})
WHERE topic_id IS NOT NULL
GROUP BY 1 HAVING expected IS DISTINCT FROM actual"""

FEED_WINDOW = """
SELECT id, publication_date, updated_date, source,
       publication_date > DATE '2026-10-06' AS is_future_dated
FROM works WHERE publication_date >= DATE '2026-09-06'"""

LATEST_WORK_VERSIONS = """
SELECT id, updated_date, source, title, cited_by_count,
       count(DISTINCT updated_date) OVER (PARTITION BY id) AS versions,
       count(*) OVER (PARTITION BY id) AS deliveries
FROM (SELECT id, updated_date, 'snapshot' AS source, title, cited_by_count, '' AS fetch_date
      FROM snapshot_works
      UNION ALL
      SELECT id, nullif(updated_date, '')::TIMESTAMP, 'api', title, cited_by_count, fetch_date
      FROM feed_records)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY updated_date DESC NULLS LAST, source DESC, fetch_date) = 1"""

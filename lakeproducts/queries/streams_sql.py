"""DuckDB batch queries that define the expected results of the streaming jobs."""

from lakeproducts.queries.products_sql import by_country_year
from lakeproducts.queries.quality_sql import RUN_WATCH
from lakeproducts.queries.register_sql import ALL_RELEASES_APPLIED
from lakeproducts.queries.works_sql import ALL_FETCHES_APPLIED

FEED_STREAM_UPSERT = ALL_FETCHES_APPLIED

FEED_STREAM_COUNTRY_YEAR = f"""
WITH streamed AS ({ALL_FETCHES_APPLIED})
SELECT * EXCLUDE (open_access_share, sdg_tagged_share) FROM ({by_country_year("streamed")})"""

FEED_STREAM_VERSIONS = """
SELECT id, nullif(updated_date, '')::TIMESTAMP AS updated_date, min(fetch_date) AS first_fetch_date,
       max(fetch_date) AS last_fetch_date, count(*) AS deliveries
FROM feed_records WHERE feed_records.updated_date != ''
GROUP BY 1, 2"""

RELEASE_STREAM_HISTORY = ALL_RELEASES_APPLIED

RUN_WATCH_STREAM = f"""
SELECT job_name, problem, run_id, status, start_date FROM ({RUN_WATCH}) WHERE problem IS NOT NULL"""

RUN_OUTCOMES_STREAM = """
SELECT split_part(job_name, '-', 1) AS job_kind, start_date::DATE AS run_day, count(*) AS runs,
       count(*) FILTER (status = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (status IN ('FAILED', 'TIMED_OUT', 'ABORTED')) AS failed,
       avg(date_diff('microsecond', start_date, stop_date) / 1e6)
           FILTER (status = 'SUCCEEDED') AS mean_seconds
FROM (SELECT DISTINCT * FROM job_runs)
GROUP BY 1, 2"""

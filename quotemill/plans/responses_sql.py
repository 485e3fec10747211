"""DuckDB SQL reference queries for news responses."""

from quotemill.plans.inputs_sql import (
    PUBLISHED_SCORE,
    RESPONSES,
    label,
    scores_cte,
    utc_date,
)

NEWS_JSON_SCAN = (
    f"WITH {RESPONSES} SELECT * EXCLUDE (fetched_at, is_newest) FROM returned"
)

NEWS_SENTIMENT = f"""
    WITH {RESPONSES}, counted AS (FROM returned WHERE is_newest AND pos <= 20), {scores_cte("counted")}
    SELECT ticker, response_id, count(compound) AS headlines, coalesce(avg(compound), 0) AS score,
           {label(PUBLISHED_SCORE)} AS label
    FROM companies
    LEFT JOIN (SELECT ticker, response_id FROM responses WHERE is_newest) USING (ticker)
    LEFT JOIN (SELECT response_id, compound FROM counted JOIN scores USING (title)) USING (response_id)
    GROUP BY ticker, response_id"""

NEWS_FETCH_HEALTH = f"""
    WITH {RESPONSES},
    endings AS (
        SELECT *, CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status >= 400 THEN 'http_error'
                       WHEN NOT usable THEN 'bad_body'
                       WHEN response_id NOT IN (SELECT response_id FROM returned) THEN 'no_articles'
                       WHEN response_id IN (SELECT response_id FROM returned WHERE pos <= 20 AND title <> '')
                       THEN 'ok' ELSE 'no_titles' END AS ending
        FROM responses)
    SELECT ticker, count(response_id) AS responses, count(*) FILTER (NOT usable) AS unusable,
           max(fetched_at) FILTER (usable) AS last_usable_at,
           coalesce(max(ending) FILTER (is_newest), 'never_fetched') AS outcome
    FROM companies LEFT JOIN endings USING (ticker) GROUP BY ticker"""

NEWS_STORE_MERGE = f"""
    WITH {RESPONSES}
    SELECT ticker, url, title, source_name, published_at,
           min(fetched_at) OVER link AS first_seen, max(fetched_at) OVER link AS last_seen
    FROM returned WHERE url <> '' WINDOW link AS (PARTITION BY ticker, url)
    QUALIFY row_number() OVER (link ORDER BY fetched_at DESC, response_id DESC, pos) = 1"""

EXACT_NEWS_REACH = f"""
    WITH {RESPONSES}
    SELECT period, count(*) AS sightings, count(DISTINCT url) AS urls, count(DISTINCT source_name) AS outlets,
           count(DISTINCT ticker) AS tickers
    FROM (SELECT *, unnest([CAST({utc_date("fetched_at")} AS VARCHAR), 'all']) AS period FROM returned)
    GROUP BY period"""

"""DuckDB SQL stating what queries return, used to check the Spark jobs.

The raw tables are registered as views under their own names (posts,
comments, case_reports, entity_terms). Each statement is written
independently of the Spark plans, straight from the rules of its query:
cleaning, the UTC day of epoch seconds, substring mentions of lowercased
names, and the date-aligned panel. Queries whose results SQL cannot state
exactly (estimates, models, streams with watermarks) have no entry.
"""

from __future__ import annotations

# UTC calendar day of epoch seconds.
_DAY = "CAST(DATE '1970-01-01' + CAST(floor({c} / 86400.0) AS INTEGER) AS DATE)"
# UTC timestamp of epoch seconds.
_TS = "make_timestamp(CAST({c} AS BIGINT) * 1000000)"

CLEAN_POSTS_WHERE = (
    "author IS NOT NULL AND created_utc IS NOT NULL AND id IS NOT NULL AND link_flair_text IS NOT NULL "
    "AND num_comments IS NOT NULL AND selftext IS NOT NULL AND community IS NOT NULL AND title IS NOT NULL"
)
CLEAN_COMMENTS_WHERE = (
    "author IS NOT NULL AND body IS NOT NULL AND created_utc IS NOT NULL AND id IS NOT NULL AND community IS NOT NULL"
)

MESSAGES_CTE = f"""
msgs AS (
  SELECT 'post' AS kind, {_DAY.format(c='created_utc')} AS day, selftext AS text, author, community,
         CAST(NULL AS VARCHAR) AS link_id
  FROM posts WHERE {CLEAN_POSTS_WHERE}
  UNION ALL
  SELECT 'comment', {_DAY.format(c='created_utc')}, body, author, community, link_id
  FROM comments WHERE {CLEAN_COMMENTS_WHERE}
),
hits AS (
  SELECT m.*, e.idx, e.entity
  FROM msgs m JOIN entity_terms e ON contains(lower(m.text), lower(e.entity))
)"""

DAILY_CTE = f"""{MESSAGES_CTE},
days AS (SELECT DISTINCT day FROM msgs),
day_hits AS (
  SELECT day, idx, count(*) FILTER (WHERE kind = 'post') AS posts,
         count(*) FILTER (WHERE kind = 'comment') AS comments
  FROM hits GROUP BY day, idx
),
daily AS (
  SELECT d.day, e.entity, e.idx,
         CAST(coalesce(h.posts, 0) AS BIGINT) AS posts,
         CAST(coalesce(h.comments, 0) AS BIGINT) AS comments,
         CAST(coalesce(h.posts, 0) + coalesce(h.comments, 0) AS BIGINT) AS posts_comments
  FROM days d CROSS JOIN entity_terms e
  LEFT JOIN day_hits h ON h.day = d.day AND h.idx = e.idx
)"""

METRICS_CTE = """
summed AS (
  SELECT date, state, CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(deaths) AS BIGINT) AS deaths
  FROM case_reports
  WHERE date IS NOT NULL AND state IS NOT NULL AND cases IS NOT NULL AND deaths IS NOT NULL
  GROUP BY date, state
),
dates AS (SELECT DISTINCT date FROM summed),
met AS (
  SELECT e.entity, e.idx, d.date,
         CAST(coalesce(s.cases, 0) AS BIGINT) AS cases, CAST(coalesce(s.deaths, 0) AS BIGINT) AS deaths
  FROM dates d CROSS JOIN entity_terms e
  LEFT JOIN summed s ON s.date = d.date AND s.state = e.entity
)"""

PANEL_CTE = f"""{DAILY_CTE},{METRICS_CTE},
panel AS (
  SELECT m.entity, m.idx, m.date,
         CAST(coalesce(d.posts, 0) AS BIGINT) AS posts,
         CAST(coalesce(d.comments, 0) AS BIGINT) AS comments,
         CAST(coalesce(d.posts_comments, 0) AS BIGINT) AS posts_comments,
         m.cases, m.deaths
  FROM met m LEFT JOIN daily d ON d.day = m.date AND d.idx = m.idx
)"""


def _r(x: str, y: str) -> str:
    """Pearson r, NULL on zero variance."""
    return f"CASE WHEN var_pop({x}) > 0 AND var_pop({y}) > 0 THEN corr({y}, {x}) END"


_SIX_R = f"""
    {_r('posts', 'cases')} AS posts_cases,
    {_r('posts', 'deaths')} AS posts_deaths,
    {_r('comments', 'cases')} AS comments_cases,
    {_r('comments', 'deaths')} AS comments_deaths,
    {_r('posts_comments', 'cases')} AS posts_comments_cases,
    {_r('posts_comments', 'deaths')} AS posts_comments_deaths"""

CORRELATIONS_CTE = f"""{PANEL_CTE},
corrs AS (SELECT entity, idx, {_SIX_R} FROM panel GROUP BY entity, idx)"""

SCOPED_CTE = f"""{DAILY_CTE},
kind_days AS (SELECT day, bool_or(kind = 'post') AS has_post, bool_or(kind = 'comment') AS has_comment FROM msgs GROUP BY day),
scoped AS (
  SELECT 'posts' AS scope, d.day, d.entity, d.idx, d.posts AS mentions FROM daily d JOIN kind_days k USING (day) WHERE k.has_post
  UNION ALL
  SELECT 'comments', d.day, d.entity, d.idx, d.comments FROM daily d JOIN kind_days k USING (day) WHERE k.has_comment
  UNION ALL
  SELECT 'posts_comments', d.day, d.entity, d.idx, d.posts_comments FROM daily d
)"""

POSITION_CTE = f"""{SCOPED_CTE},{METRICS_CTE},
numbered AS (SELECT scope, idx, mentions, row_number() OVER (PARTITION BY scope, idx ORDER BY day) AS pos FROM scoped),
met_pos AS (SELECT *, row_number() OVER (PARTITION BY idx ORDER BY date) AS pos FROM met),
by_pos AS (
  SELECT m.entity, m.idx, m.date, p.mentions AS posts, c.mentions AS comments, b.mentions AS posts_comments,
         m.cases, m.deaths, CAST(m.pos AS INTEGER) AS pos
  FROM met_pos m
  JOIN numbered p ON p.scope = 'posts' AND p.idx = m.idx AND p.pos = m.pos
  JOIN numbered c ON c.scope = 'comments' AND c.idx = m.idx AND c.pos = m.pos
  JOIN numbered b ON b.scope = 'posts_comments' AND b.idx = m.idx AND b.pos = m.pos
)"""

NEW_METRICS_CTE = """
new_met AS (
  SELECT entity, date,
         cases - coalesce(lag(cases) OVER (PARTITION BY entity ORDER BY date), 0) AS new_cases,
         deaths - coalesce(lag(deaths) OVER (PARTITION BY entity ORDER BY date), 0) AS new_deaths
  FROM met
)"""

LAGGED_CTE = f"""{DAILY_CTE},{METRICS_CTE},
lags AS (SELECT unnest(range(-14, 15)) AS lag),
lagged AS (
  SELECT m.entity, CAST(l.lag AS INTEGER) AS lag,
         {_r('coalesce(d.posts_comments, 0)', 'm.cases')} AS r
  FROM met m CROSS JOIN lags l
  LEFT JOIN daily d ON d.idx = m.idx AND d.day = m.date - CAST(l.lag AS INTEGER)
  GROUP BY m.entity, l.lag
)"""

POST_COLUMNS = "author, created_utc, id, link_flair_text, num_comments, selftext, community, title"

CLEAN_POSTS_SQL = f"""
SELECT author, {_TS.format(c='created_utc')} AS created_utc, id, link_flair_text, num_comments, selftext, community, title
FROM posts WHERE {CLEAN_POSTS_WHERE}"""

CLEAN_COMMENTS_SQL = f"""
SELECT author, {_TS.format(c='created_utc')} AS created_utc, id, '' AS link_flair_text, CAST(0 AS BIGINT) AS num_comments,
       body AS selftext, community, '' AS title
FROM comments WHERE {CLEAN_COMMENTS_WHERE}"""

DAILY_MENTIONS_SQL = f"WITH {DAILY_CTE} SELECT day, entity, idx, posts, comments, posts_comments FROM daily"

MENTIONS_WIDE_SQL = f"WITH {SCOPED_CTE} SELECT scope, day, entity, mentions FROM scoped"

COMMUNITY_MENTIONS_SQL = f"""WITH {MESSAGES_CTE}
SELECT community, day, entity, count(*) AS mentions FROM hits GROUP BY community, day, entity"""

WEEKLY_MENTIONS_SQL = f"""WITH {MESSAGES_CTE},
weeks AS (SELECT DISTINCT day - CAST(dayofweek(day) AS INTEGER) AS week FROM msgs),
wk AS (SELECT day - CAST(dayofweek(day) AS INTEGER) AS week, idx, count(*) AS n FROM hits GROUP BY 1, 2)
SELECT w.week, e.entity, CAST(coalesce(wk.n, 0) AS BIGINT) AS mentions
FROM weeks w CROSS JOIN entity_terms e LEFT JOIN wk ON wk.week = w.week AND wk.idx = e.idx"""

CO_MENTIONS_SQL = f"""WITH {MESSAGES_CTE},
numbered AS (SELECT *, row_number() OVER () AS mid FROM msgs),
h AS (SELECT n.mid, n.day, e.idx FROM numbered n JOIN entity_terms e ON contains(lower(n.text), lower(e.entity)))
SELECT a.day, a.idx AS idx_a, b.idx AS idx_b, count(*) AS messages
FROM h a JOIN h b ON a.mid = b.mid AND a.idx < b.idx
GROUP BY a.day, a.idx, b.idx"""

MENTION_SHARE_SQL = f"""WITH {DAILY_CTE},
per_day AS (SELECT day, count(*) AS messages FROM msgs GROUP BY day)
SELECT d.day, d.entity, p.messages, d.posts_comments AS mentions, d.posts_comments / p.messages AS share
FROM daily d JOIN per_day p USING (day)"""

DISTINCT_AUTHORS_SQL = f"""WITH {MESSAGES_CTE}
SELECT day, entity, count(DISTINCT CASE WHEN author <> '[deleted]' THEN author END) AS authors
FROM hits GROUP BY day, entity"""

TOP_THREADS_SQL = f"""WITH {MESSAGES_CTE},
t AS (SELECT entity, link_id, count(*) AS mentions FROM hits WHERE kind = 'comment' GROUP BY entity, link_id),
r AS (SELECT *, row_number() OVER (PARTITION BY entity ORDER BY mentions DESC, link_id ASC) AS rank FROM t)
SELECT entity, CAST(rank AS INTEGER) AS rank, link_id, mentions FROM r WHERE rank <= 3"""

DICTIONARY_MATCH_SQL = f"""
WITH raw AS (
  SELECT 'post' AS kind, id, retrieved_on, {_DAY.format(c='created_utc')} AS day, selftext AS text FROM posts
  UNION ALL
  SELECT 'comment', id, retrieved_on, {_DAY.format(c='created_utc')}, body FROM comments
)
SELECT r.kind, r.id, r.retrieved_on, r.day, e.idx, e.entity
FROM raw r JOIN entity_terms e ON contains(lower(r.text), lower(e.entity))"""

MENTION_FLAGS_SQL = f"""
WITH names AS (SELECT list(lower(entity) ORDER BY idx) AS l FROM entity_terms),
raw AS (
  SELECT 'post' AS kind, id, retrieved_on, selftext AS text FROM posts
  UNION ALL
  SELECT 'comment', id, retrieved_on, body FROM comments
)
SELECT r.kind, r.id, {_TS.format(c='r.retrieved_on')} AS retrieved_on,
       list_transform(n.l, lambda x: CAST(CASE WHEN coalesce(contains(lower(r.text), x), false) THEN 1 ELSE 0 END AS INTEGER)) AS flags
FROM raw r CROSS JOIN names n"""

CLEAN_METRICS_SQL = f"""WITH {METRICS_CTE.lstrip()},
states AS (SELECT DISTINCT state FROM summed)
SELECT d.date, s.state, CAST(coalesce(x.cases, 0) AS BIGINT) AS cases, CAST(coalesce(x.deaths, 0) AS BIGINT) AS deaths
FROM dates d CROSS JOIN states s LEFT JOIN summed x ON x.date = d.date AND x.state = s.state"""

ENTITY_SERIES_SQL = f"""WITH {METRICS_CTE.lstrip()},
states AS (SELECT DISTINCT state FROM summed)
SELECT d.date, s.state, CAST(coalesce(x.cases, 0) AS BIGINT) AS value
FROM dates d CROSS JOIN states s LEFT JOIN summed x ON x.date = d.date AND x.state = s.state"""

DAILY_NEW_METRICS_SQL = f"WITH {METRICS_CTE.lstrip()},{NEW_METRICS_CTE} SELECT entity, date, new_cases, new_deaths FROM new_met"

LATEST_TOTALS_SQL = f"""WITH {METRICS_CTE.lstrip()}
SELECT entity, idx, date, cases, deaths FROM met WHERE date = (SELECT max(date) FROM dates)"""

METRICS_QUALITY_SQL = """
WITH per_day AS (SELECT state, date, sum(cases) AS c FROM case_reports WHERE cases IS NOT NULL GROUP BY state, date),
f AS (SELECT c < lag(c) OVER (PARTITION BY state ORDER BY date) AS fell FROM per_day)
SELECT 'null_cases' AS "check", CAST(count(*) FILTER (WHERE cases IS NULL) AS BIGINT) AS issues FROM case_reports
UNION ALL SELECT 'null_deaths', count(*) FILTER (WHERE deaths IS NULL) FROM case_reports
UNION ALL SELECT 'null_fips', count(*) FILTER (WHERE fips IS NULL) FROM case_reports
UNION ALL SELECT 'exact_repeats', (SELECT count(*) FROM case_reports) - (SELECT count(*) FROM (SELECT DISTINCT * FROM case_reports))
UNION ALL SELECT 'duplicate_keys', (SELECT count(*) FROM (SELECT date, state FROM case_reports GROUP BY date, state HAVING count(*) > 1))
UNION ALL SELECT 'unknown_states', (SELECT count(DISTINCT state) FROM case_reports WHERE state NOT IN (SELECT entity FROM entity_terms))
UNION ALL SELECT 'unreported_entities', (SELECT count(*) FROM entity_terms WHERE entity NOT IN (SELECT state FROM case_reports))
UNION ALL SELECT 'falls', (SELECT count(*) FROM f WHERE fell)"""

ENTITY_PANEL_SQL = f"WITH {PANEL_CTE} SELECT entity, idx, date, posts, comments, posts_comments, cases, deaths FROM panel"

ENTITY_PANEL_BY_POSITION_SQL = f"WITH {POSITION_CTE} SELECT * FROM by_pos"


def _norm(c: str) -> str:
    return (
        f"CASE WHEN max({c}) OVER w <> 0 THEN ({c} - min({c}) OVER w) / CAST(max({c}) OVER w AS DOUBLE) "
        f"ELSE CAST({c} AS DOUBLE) END AS {c}"
    )


NORMALIZED_PANEL_SQL = f"""WITH {PANEL_CTE}
SELECT entity, date, {', '.join(_norm(c) for c in ['posts', 'comments', 'posts_comments', 'cases', 'deaths'])}
FROM panel WINDOW w AS (PARTITION BY entity)"""

SERIES_MIN_MAX_SQL = f"""WITH {PANEL_CTE}
""" + "\nUNION ALL\n".join(
    f"SELECT entity, '{c}' AS measure, min({c}) AS lo, max({c}) AS hi FROM panel GROUP BY entity"
    for c in ["posts", "comments", "posts_comments", "cases", "deaths"]
)

CORRELATION_REPORT_SQL = f"WITH {CORRELATIONS_CTE} SELECT * FROM corrs"

CORRELATION_LOOKUP_SQL = f"WITH {CORRELATIONS_CTE} SELECT entity, posts_comments_cases FROM corrs WHERE entity = 'Norvale'"

FLAGSHIP_SQL = f"WITH {CORRELATIONS_CTE} SELECT entity, idx, round(posts_comments_cases, 6) AS r FROM corrs"

CSV_SINK_SINGLE_SQL = f"""WITH {CORRELATIONS_CTE}
SELECT CAST(row_number() OVER (ORDER BY idx) AS INTEGER) AS pos, entity,
  coalesce(posts_cases, 'NaN'::DOUBLE) AS posts_cases, coalesce(posts_deaths, 'NaN'::DOUBLE) AS posts_deaths,
  coalesce(comments_cases, 'NaN'::DOUBLE) AS comments_cases, coalesce(comments_deaths, 'NaN'::DOUBLE) AS comments_deaths,
  coalesce(posts_comments_cases, 'NaN'::DOUBLE) AS posts_comments_cases,
  coalesce(posts_comments_deaths, 'NaN'::DOUBLE) AS posts_comments_deaths
FROM corrs"""

SUMMARY_TOTALS_SQL = f"""WITH {PANEL_CTE}
SELECT 'Mentions' AS measure, CAST(coalesce(sum(posts_comments), 0) AS BIGINT) AS total FROM daily
UNION ALL SELECT 'Cases', CAST(sum(cases) AS BIGINT) FROM met WHERE date = (SELECT max(date) FROM dates)
UNION ALL SELECT 'Deaths', CAST(sum(deaths) AS BIGINT) FROM met WHERE date = (SELECT max(date) FROM dates)"""

ALIGNMENT_DRIFT_SQL = f"""WITH {POSITION_CTE},
panel AS (
  SELECT m.entity, m.idx, m.date, CAST(coalesce(d.posts_comments, 0) AS BIGINT) AS posts_comments, m.cases
  FROM met m LEFT JOIN daily d ON d.day = m.date AND d.idx = m.idx
),
a AS (SELECT entity, {_r('posts_comments', 'cases')} AS r_date FROM panel GROUP BY entity),
b AS (SELECT entity, {_r('posts_comments', 'cases')} AS r_position FROM by_pos GROUP BY entity)
SELECT a.entity, a.r_date, b.r_position, b.r_position - a.r_date AS drift FROM a LEFT JOIN b USING (entity)"""

LAGGED_SQL = f"WITH {LAGGED_CTE} SELECT entity, lag, r FROM lagged"

BEST_LAG_SQL = f"""WITH {LAGGED_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY entity ORDER BY round(r, 10) DESC, abs(lag), lag) AS rn FROM lagged WHERE r IS NOT NULL)
SELECT entity, lag, r FROM ranked WHERE rn = 1"""

ROLLING_SQL = f"""WITH {PANEL_CTE},
w AS (
  SELECT entity, date, row_number() OVER (PARTITION BY entity ORDER BY date) AS n,
    CASE WHEN var_pop(posts_comments) OVER f > 0 AND var_pop(cases) OVER f > 0
         THEN corr(cases, posts_comments) OVER f END AS r
  FROM panel WINDOW f AS (PARTITION BY entity ORDER BY date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)
)
SELECT entity, date, r FROM w WHERE n >= 28"""

REGRESSION_SQL = f"""WITH {PANEL_CTE},{NEW_METRICS_CTE},
pairs AS (SELECT p.entity, p.posts_comments AS x, n.new_cases AS y FROM panel p JOIN new_met n USING (entity, date))
SELECT entity, count(*) AS n,
  CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
  CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
  CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(y, x) * corr(y, x) END AS r2
FROM pairs GROUP BY entity"""

UNION_MESSAGES_SQL = f"""
SELECT 'post' AS kind, * FROM ({CLEAN_POSTS_SQL})
UNION ALL
SELECT 'comment' AS kind, * FROM ({CLEAN_COMMENTS_SQL})"""

_POST_MISSING = ", ".join(
    f"CASE WHEN {c} IS NULL THEN '{c}' END"
    for c in ["author", "created_utc", "id", "link_flair_text", "num_comments", "selftext", "community", "title"]
)
_COMMENT_MISSING = ", ".join(
    f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in ["author", "body", "created_utc", "id", "community"]
)

VALIDATE_MESSAGES_SQL = f"""
SELECT 'post' AS kind, id, {_TS.format(c='retrieved_on')} AS retrieved_on, concat_ws(',', {_POST_MISSING}) AS missing
FROM posts WHERE NOT ({CLEAN_POSTS_WHERE})
UNION ALL
SELECT 'comment', id, {_TS.format(c='retrieved_on')}, concat_ws(',', {_COMMENT_MISSING})
FROM comments WHERE NOT ({CLEAN_COMMENTS_WHERE})"""

PROFILE_MESSAGES_SQL = f"""
SELECT 'original' AS stage, CAST((SELECT count(*) FROM posts) + (SELECT count(*) FROM comments) AS BIGINT) AS row_count
UNION ALL
SELECT 'cleaned', CAST((SELECT count(*) FROM posts WHERE {CLEAN_POSTS_WHERE})
                     + (SELECT count(*) FROM comments WHERE {CLEAN_COMMENTS_WHERE}) AS BIGINT)"""

PROFILE_METRICS_SQL = """
WITH c AS (SELECT * FROM case_reports WHERE date IS NOT NULL AND state IS NOT NULL AND cases IS NOT NULL AND deaths IS NOT NULL)
SELECT 'raw' AS stage, CAST(count(*) AS BIGINT) AS row_count FROM case_reports
UNION ALL SELECT 'cleaned', count(*) FROM c
UNION ALL SELECT 'pivoted', count(DISTINCT date) FROM c"""

TEXT_REPORT_SQL = f"""
SELECT 'Original count: ' || CAST((SELECT count(*) FROM posts) + (SELECT count(*) FROM comments) AS VARCHAR) AS line
UNION ALL
SELECT 'Cleaned count: ' || CAST((SELECT count(*) FROM posts WHERE {CLEAN_POSTS_WHERE})
                               + (SELECT count(*) FROM comments WHERE {CLEAN_COMMENTS_WHERE}) AS VARCHAR)"""


def _dup(table: str, kind: str) -> str:
    return f"""SELECT '{kind}' AS kind, CAST(count(*) AS BIGINT) AS rows,
  CAST((SELECT count(DISTINCT id) FROM {table}) AS BIGINT) AS ids,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) AS exact_repeats,
  CAST((SELECT count(*) FROM (SELECT id FROM {table} GROUP BY id HAVING count(DISTINCT retrieved_on) > 1)) AS BIGINT)
    AS refetched_ids
FROM {table}"""


DUPLICATE_REPORT_SQL = _dup("posts", "post") + "\nUNION ALL\n" + _dup("comments", "comment")

LATE_ARRIVAL_SQL = f"""
WITH r AS (
  SELECT 'post' AS kind, created_utc, retrieved_on FROM posts WHERE created_utc IS NOT NULL
  UNION ALL SELECT 'comment', created_utc, retrieved_on FROM comments WHERE created_utc IS NOT NULL
)
SELECT kind, {_DAY.format(c='created_utc')} AS day, count(*) AS messages,
       count(*) FILTER (WHERE retrieved_on - created_utc > 2592000) AS late,
       max(retrieved_on - created_utc) AS max_lag
FROM r GROUP BY 1, 2"""

UNMATCHED_SQL = f"""WITH {DAILY_CTE}
SELECT 'no_mentions' AS issue, e.entity AS name FROM entity_terms e
WHERE coalesce((SELECT sum(posts_comments) FROM daily d WHERE d.idx = e.idx), 0) = 0
UNION ALL
SELECT 'no_reports', entity FROM entity_terms WHERE entity NOT IN (SELECT state FROM case_reports)
UNION ALL
SELECT DISTINCT 'not_in_dictionary', state FROM case_reports WHERE state NOT IN (SELECT entity FROM entity_terms)"""

ENTITY_DICTIONARY_SQL = "SELECT idx, entity FROM entity_terms"

ENTITY_SLUG_SQL = r"SELECT idx, entity, lower(regexp_replace(entity, '\s+', '_', 'g')) AS slug FROM entity_terms"


def _landing(table: str, kind: str) -> str:
    return f"""SELECT '{kind}' AS kind, community,
  CASE WHEN created_utc IS NULL THEN NULL ELSE
    strftime(d - CAST(dayofweek(d) AS INTEGER), '%Y-%m-%d') || '_' || strftime(d - CAST(dayofweek(d) AS INTEGER) + 7, '%Y-%m-%d')
  END AS period,
  id, {_TS.format(c='created_utc')} AS created_utc, {_TS.format(c='retrieved_on')} AS retrieved_on
FROM (SELECT *, {_DAY.format(c='created_utc')} AS d FROM {table})"""


WEEKLY_LANDING_SQL = _landing("posts", "posts") + "\nUNION ALL\n" + _landing("comments", "comments")

LANDING_MANIFEST_SQL = f"""
WITH l AS ({WEEKLY_LANDING_SQL})
SELECT community, kind, period, count(*) AS rows, count(DISTINCT id) AS ids,
       min(created_utc) AS "first", max(created_utc) AS "last"
FROM l GROUP BY community, kind, period"""

TIME_RANGE_SQL = f"""
WITH r AS (
  SELECT 'post' AS kind, id, community, created_utc, retrieved_on FROM posts
  UNION ALL SELECT 'comment', id, community, created_utc, retrieved_on FROM comments
)
SELECT kind, id, community, {_TS.format(c='created_utc')} AS created_utc, retrieved_on FROM r
WHERE community IN ('Outbreak', 'FluWatch')
  AND created_utc >= epoch(TIMESTAMP '2020-02-02 00:00:00') AND created_utc < epoch(TIMESTAMP '2020-02-09 00:00:00')"""

PAGE_AFTER_CURSOR_SQL = f"""
WITH c AS (
  SELECT DISTINCT created_utc, id FROM comments
  WHERE community = 'Outbreak' AND created_utc IS NOT NULL
    AND (created_utc > epoch(TIMESTAMP '2020-03-01 00:00:00')
         OR (created_utc = epoch(TIMESTAMP '2020-03-01 00:00:00') AND id > ''))
),
p AS (SELECT *, row_number() OVER (ORDER BY created_utc, id) AS pos FROM c)
SELECT CAST(pos AS INTEGER) AS pos, id, {_TS.format(c='created_utc')} AS created_utc FROM p WHERE pos <= 500"""

LATEST_VERSION_SQL = f"""
WITH r AS (
  SELECT 'post' AS kind, id, author, created_utc, selftext AS text, score, retrieved_on FROM posts
  UNION ALL SELECT 'comment', id, author, created_utc, body, score, retrieved_on FROM comments
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY kind, id ORDER BY retrieved_on DESC) AS rn,
                  count(*) OVER (PARTITION BY kind, id) AS versions FROM r)
SELECT kind, id, author, {_TS.format(c='created_utc')} AS created_utc, text, score,
       {_TS.format(c='retrieved_on')} AS retrieved_on, CAST(versions AS BIGINT) AS versions
FROM ranked WHERE rn = 1"""

POSITIONAL_CORRELATIONS_SQL = f"""WITH {POSITION_CTE}
SELECT t.entity, t.idx, c.* EXCLUDE idx
FROM entity_terms t LEFT JOIN (SELECT idx, {_SIX_R} FROM by_pos GROUP BY idx) c USING (idx)"""

TITLE_MENTIONS_SQL = f"""
SELECT {_DAY.format(c='p.created_utc')} AS day, t.entity, t.idx,
  count(*) FILTER (contains(lower(p.title), lower(t.entity))) AS titles,
  count(*) FILTER (contains(lower(p.selftext), lower(t.entity))) AS bodies,
  count(*) FILTER (contains(lower(p.title), lower(t.entity)) OR contains(lower(p.selftext), lower(t.entity))) AS either
FROM posts p, entity_terms t WHERE {CLEAN_POSTS_WHERE} GROUP BY ALL"""

THREAD_MENTIONS_SQL = f"""
WITH named AS (
  SELECT DISTINCT p.id, t.idx FROM posts p, entity_terms t
  WHERE contains(lower(p.title), lower(t.entity)) OR contains(lower(p.selftext), lower(t.entity))
),
pairs AS (
  SELECT {_DAY.format(c='c.created_utc')} AS day, t.entity, t.idx, contains(lower(c.body), lower(t.entity)) AS own,
    n.idx IS NOT NULL AS under
  FROM (SELECT * FROM comments WHERE {CLEAN_COMMENTS_WHERE}) c CROSS JOIN entity_terms t
  LEFT JOIN named n ON c.link_id = 't3_' || n.id AND n.idx = t.idx
)
SELECT day, entity, idx, count(*) FILTER (own) AS own, count(*) FILTER (NOT own) AS thread, count(*) AS total
FROM pairs WHERE own OR under GROUP BY ALL"""

PER_CAPITA_SQL = f"""WITH {PANEL_CTE},
m AS (SELECT idx, sum(posts_comments) AS mentions FROM daily GROUP BY idx),
l AS (SELECT idx, cases, deaths FROM panel WHERE date = (SELECT max(date) FROM panel)),
x AS (
  SELECT t.entity, t.idx, r.population, CAST(coalesce(m.mentions, 0) AS BIGINT) AS mentions,
    CAST(coalesce(l.cases, 0) AS BIGINT) AS cases, CAST(coalesce(l.deaths, 0) AS BIGINT) AS deaths,
    CASE WHEN r.population > 0 THEN 100000.0 / r.population END AS per
  FROM entity_terms t LEFT JOIN region_population r ON r.state = t.entity LEFT JOIN m USING (idx) LEFT JOIN l USING (idx)
)
SELECT * EXCLUDE per, mentions * per AS mentions_rate, cases * per AS cases_rate, deaths * per AS deaths_rate FROM x"""

ORACLE: dict[str, str] = {
    "positional_correlation_report": POSITIONAL_CORRELATIONS_SQL,
    "title_mentions": TITLE_MENTIONS_SQL,
    "thread_mentions": THREAD_MENTIONS_SQL,
    "per_capita_report": PER_CAPITA_SQL,
    "daily_mentions": DAILY_MENTIONS_SQL,
    "mentions_wide": MENTIONS_WIDE_SQL,
    "community_mentions": COMMUNITY_MENTIONS_SQL,
    "weekly_mentions": WEEKLY_MENTIONS_SQL,
    "co_mentions": CO_MENTIONS_SQL,
    "mention_share": MENTION_SHARE_SQL,
    "distinct_mentioning_authors": DISTINCT_AUTHORS_SQL,
    "top_threads_by_mentions": TOP_THREADS_SQL,
    "dictionary_match": DICTIONARY_MATCH_SQL,
    "mention_flags": MENTION_FLAGS_SQL,
    "clean_metrics": CLEAN_METRICS_SQL,
    "entity_series": ENTITY_SERIES_SQL,
    "daily_new_metrics": DAILY_NEW_METRICS_SQL,
    "latest_totals": LATEST_TOTALS_SQL,
    "metrics_quality_report": METRICS_QUALITY_SQL,
    "entity_panel": ENTITY_PANEL_SQL,
    "entity_panel_by_position": ENTITY_PANEL_BY_POSITION_SQL,
    "normalized_panel": NORMALIZED_PANEL_SQL,
    "series_min_max": SERIES_MIN_MAX_SQL,
    "correlation_report": CORRELATION_REPORT_SQL,
    "correlation_lookup": CORRELATION_LOOKUP_SQL,
    "flagship_correlation": FLAGSHIP_SQL,
    "summary_totals": SUMMARY_TOTALS_SQL,
    "alignment_drift": ALIGNMENT_DRIFT_SQL,
    "lagged_correlation_scan": LAGGED_SQL,
    "best_lag": BEST_LAG_SQL,
    "rolling_correlation": ROLLING_SQL,
    "mentions_vs_new_cases_regression": REGRESSION_SQL,
    "clean_posts": CLEAN_POSTS_SQL,
    "clean_comments": CLEAN_COMMENTS_SQL,
    "union_messages": UNION_MESSAGES_SQL,
    "validate_messages": VALIDATE_MESSAGES_SQL,
    "profile_messages": PROFILE_MESSAGES_SQL,
    "profile_metrics": PROFILE_METRICS_SQL,
    "text_report_sink": TEXT_REPORT_SQL,
    "duplicate_message_report": DUPLICATE_REPORT_SQL,
    "late_arrival_profile": LATE_ARRIVAL_SQL,
    "unmatched_entities": UNMATCHED_SQL,
    "entity_dictionary": ENTITY_DICTIONARY_SQL,
    "entity_slug": ENTITY_SLUG_SQL,
    "csv_sink_append": CLEAN_POSTS_SQL,
    "csv_sink_single": CSV_SINK_SINGLE_SQL,
    "csv_sink_by_entity": ENTITY_PANEL_SQL,
    "entity_partition_scan": ENTITY_PANEL_SQL + " WHERE entity = 'St. Aldric'",
    "table_sink": CORRELATION_REPORT_SQL,
    "end_to_end_analysis": CORRELATION_REPORT_SQL,
    "weekly_landing": WEEKLY_LANDING_SQL,
    "landing_restart": WEEKLY_LANDING_SQL,
    "landing_manifest": LANDING_MANIFEST_SQL,
    "time_range_extract": TIME_RANGE_SQL,
    "page_after_cursor": PAGE_AFTER_CURSOR_SQL,
    "message_latest_version": LATEST_VERSION_SQL,
    "streaming_daily_mentions": DAILY_MENTIONS_SQL,
    "incremental_daily_mentions": DAILY_MENTIONS_SQL,
    "streaming_landing": _landing("comments", "comments"),
}

LAST_REPORT_PANEL_SQL = f"""
WITH {DAILY_CTE},
reported AS (
  SELECT date, state, CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(deaths) AS BIGINT) AS deaths
  FROM case_reports
  WHERE date IS NOT NULL AND state IS NOT NULL AND cases IS NOT NULL AND deaths IS NOT NULL
  GROUP BY date, state
)
SELECT d.day, d.entity, d.idx, d.posts_comments, r.date AS report_date, r.cases, r.deaths
FROM daily d ASOF LEFT JOIN reported r ON d.entity = r.state AND d.day >= r.date
"""

MENTION_ROLLUP_SQL = f"""
WITH {MESSAGES_CTE},
weekly AS (SELECT *, CAST(day - CAST(dayofweek(day) AS INTEGER) AS DATE) AS week FROM hits)
SELECT CASE WHEN grouping(community) = 0 AND grouping(week) = 0 THEN 'community_week'
            WHEN grouping(community) = 0 THEN 'community'
            WHEN grouping(week) = 0 THEN 'week' ELSE 'total' END AS level,
       entity, community, week, count(*) AS mentions,
       count(DISTINCT author) FILTER (WHERE author <> '[deleted]') AS authors
FROM weekly
GROUP BY GROUPING SETS ((entity, community, week), (entity, community), (entity, week), (entity))
"""

# A chain that doesn't end within as many steps as there are comments runs into a cycle.
REPLY_TREES_SQL = """
WITH RECURSIVE latest AS (
  SELECT id, arg_max(parent_id, retrieved_on) AS parent_id FROM comments GROUP BY id
),
tree AS (
  SELECT c.id, c.parent_id AS root, 1 AS depth, [c.id] AS path
  FROM latest c
  WHERE NOT starts_with(coalesce(c.parent_id, ''), 't1_') OR substr(c.parent_id, 4) NOT IN (SELECT id FROM latest)
  UNION ALL
  SELECT c.id, t.root, t.depth + 1, list_append(t.path, c.id)
  FROM tree t JOIN latest c ON c.parent_id = 't1_' || t.id
),
below AS (SELECT unnest(path) AS id, count(*) - 1 AS replies FROM tree GROUP BY 1)
SELECT l.id, t.root, t.depth, b.replies
FROM latest l LEFT JOIN tree t ON t.id = l.id LEFT JOIN below b ON b.id = l.id
"""

PAGED_INGEST_SQL = f"""
WITH m AS (
  SELECT DISTINCT kind, community, period, created_utc, id
  FROM (({_landing("posts", "posts")}) UNION ALL ({_landing("comments", "comments")}))
  WHERE created_utc IS NOT NULL
),
n AS (SELECT *, row_number() OVER (PARTITION BY kind, community, period ORDER BY created_utc, id) AS place FROM m)
SELECT kind, community, period, CAST((place + 499) // 500 AS INTEGER) AS page, count(*) AS messages,
       min(created_utc) AS first_created, arg_min(id, place) AS first_id,
       max(created_utc) AS last_created, arg_max(id, place) AS last_id
FROM n GROUP BY ALL
"""

ORACLE |= {
    "paged_ingest": PAGED_INGEST_SQL,
    "last_report_panel": LAST_REPORT_PANEL_SQL,
    "mention_rollup": MENTION_ROLLUP_SQL,
    "reply_trees": REPLY_TREES_SQL,
}

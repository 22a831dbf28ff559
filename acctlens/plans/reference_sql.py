"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is a complete query over the input tables registered as views
under their own names.  The test suite runs a job and its reference query on
the same tables and compares the rows.  The SQL is written for clarity, not
speed: it spells out the definitions (latest load wins, NULL on a zero
divisor, rows-not-days lags, NULL-padded percent changes) independently of the
Spark plans.
"""

from __future__ import annotations

_COUNTERS = ("follows_count", "followers_count", "media_count", "like_count", "comments_count")
_DERIVED = ("rank", "engagementrate", "like_media_ratio", "comments_media_ratio")
_METRICS = _COUNTERS + _DERIVED


def _stem(m: str) -> str:
    return m.split("_count")[0]


# Resolved snapshots, enriched with rank, engagement rate and per-post ratios.
_SNAPSHOTS = """
snaps AS (
  SELECT * EXCLUDE (_r) FROM (
    SELECT *, row_number() OVER (PARTITION BY name, date ORDER BY loaded_at DESC) AS _r
    FROM daily_summary) WHERE _r = 1),
enriched AS (
  SELECT *,
    CASE WHEN followers_count IS NULL THEN NULL ELSE
      CAST(rank() OVER (PARTITION BY date ORDER BY followers_count DESC NULLS LAST) AS BIGINT) END AS rank,
    100 * (like_count + comments_count) / NULLIF(followers_count, 0) AS engagementrate,
    like_count / NULLIF(media_count, 0) AS like_media_ratio,
    comments_count / NULLIF(media_count, 0) AS comments_media_ratio
  FROM snaps),
filled AS (
  SELECT *, """ + ",\n    ".join(
    f"last_value({m} IGNORE NULLS) OVER (PARTITION BY name ORDER BY date "
    f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ff_{m}" for m in _METRICS) + """
  FROM enriched)"""


def _changes_cte(p: int, tag: str = "", name: str = "changes") -> str:
    diffs = []
    pcts = []
    for m in _METRICS:
        s = _stem(m)
        if m == "rank":
            diffs.append(f"lag(rank, {p}) OVER w - rank AS rank_diff{tag}")
        else:
            diffs.append(f"{m} - lag({m}, {p}) OVER w AS {s}_diff{tag}")
        pcts.append(f"(ff_{m} / NULLIF(lag(ff_{m}, {p}) OVER w, 0) - 1) * 100 AS {s}_pct_change{tag}")
    return (f"{name} AS (\n  SELECT *, " + ",\n    ".join(diffs + pcts)
            + "\n  FROM filled WINDOW w AS (PARTITION BY name ORDER BY date))")


def _change_names(tag: str = "", funcs=("diff", "pct_change")) -> list[str]:
    return [f"{_stem(m)}_{fn}{tag}" for fn in funcs for m in _METRICS]


_SUMMARY_COLS = ", ".join(["name", "date", *_COUNTERS, *_DERIVED, *_change_names()])
_WEEKLY_COLS = ", ".join(["rank", "name", "date", *_COUNTERS, "engagementrate", "like_media_ratio",
                          "comments_media_ratio", *_change_names()])

SNAPSHOT_DEDUP = """
WITH """ + _SNAPSHOTS + """
SELECT id, name, date, follows_count, followers_count, media_count, like_count, comments_count,
       profile_picture_url, biography, website, loaded_at FROM snaps"""

LATEST_SNAPSHOT = """
WITH """ + _SNAPSHOTS + """
SELECT name, date, id, follows_count, followers_count, media_count, like_count, comments_count
FROM snaps WHERE date = (SELECT max(date) FROM snaps)"""

DAILY_RANK = """
WITH """ + _SNAPSHOTS + """
SELECT name, date, followers_count, rank FROM enriched"""

ENGAGEMENT_RATE = """
WITH """ + _SNAPSHOTS + """
SELECT name, date, engagementrate FROM enriched"""

COUNT_RATIO = """
WITH """ + _SNAPSHOTS + """
SELECT name, date, like_media_ratio, comments_media_ratio FROM enriched"""

ENRICH_SNAPSHOTS = """
WITH """ + _SNAPSHOTS + """
SELECT name, date, """ + ", ".join([*_COUNTERS, *_DERIVED]) + " FROM enriched"

CHANGE_SUMMARY = "WITH " + _SNAPSHOTS + ",\n" + _changes_cte(1) + f"\nSELECT {_SUMMARY_COLS} FROM changes"

PERIOD_DIFF = ("WITH " + _SNAPSHOTS + ",\n" + _changes_cte(1)
               + "\nSELECT name, date, " + ", ".join(_change_names(funcs=("diff",))) + " FROM changes")

PERIOD_PCT_CHANGE = ("WITH " + _SNAPSHOTS + ",\n" + _changes_cte(1)
                     + "\nSELECT name, date, " + ", ".join(_change_names(funcs=("pct_change",)))
                     + " FROM changes")

RANK_MOVEMENT = "WITH " + _SNAPSHOTS + ",\n" + _changes_cte(1) + "\nSELECT name, date, rank, rank_diff FROM changes"

FILL_CHANGES = ("WITH " + _SNAPSHOTS + ",\n" + _changes_cte(1) + "\nSELECT name, date, "
                + ", ".join([*_COUNTERS, *_DERIVED])
                + ", " + ", ".join(f"coalesce({c}, 0) AS {c}" for c in _change_names())
                + " FROM changes")

MULTI_PERIOD_CHANGES = ("WITH " + _SNAPSHOTS + ",\n" + _changes_cte(1, "_1", "c1") + ",\n"
                        + _changes_cte(7, "_7", "c7")
                        + "\nSELECT c1.name, c1.date, "
                        + ", ".join([f"c1.{c}" for c in _change_names("_1")] + [f"c7.{c}" for c in _change_names("_7")])
                        + " FROM c1 JOIN c7 ON c1.name = c7.name AND c1.date = c7.date")


def _calendar_select(days: int) -> str:
    parts = []
    for m in _METRICS:
        s = _stem(m)
        if m == "rank":
            parts.append("e.rank - c.rank AS rank_diff")
        else:
            parts.append(f"c.{m} - e.{m} AS {s}_diff")
    for m in _METRICS:
        parts.append(f"(c.ff_{m} / NULLIF(e.ff_{m}, 0) - 1) * 100 AS {_stem(m)}_pct_change")
    return ("SELECT c.name, c.date, " + ", ".join(parts)
            + f" FROM filled c LEFT JOIN filled e ON e.name = c.name AND e.date = c.date - {days}")


CALENDAR_PERIOD_CHANGE = "WITH " + _SNAPSHOTS + "\n" + _calendar_select(7)

ACCOUNT_CARD = ("WITH " + _SNAPSHOTS + ",\n" + _changes_cte(1) + """
SELECT name, date, profile_picture_url, biography, website,
       (SELECT count(DISTINCT name) FROM snaps) AS n_accounts,
       rank, follows_count, followers_count, media_count, like_count, comments_count, engagementrate,
       rank_diff, followers_diff, follows_diff, media_diff, like_diff, comments_diff, engagementrate_diff,
       rank_pct_change, followers_pct_change, follows_pct_change, media_pct_change, like_pct_change,
       comments_pct_change, engagementrate_pct_change
FROM changes WHERE date = (SELECT max(date) FROM snaps)""")

KPI_LABELS = ("WITH " + _SNAPSHOTS + ",\n" + _changes_cte(1) + """,
card AS (SELECT * FROM changes WHERE date = (SELECT max(date) FROM snaps)),
fmt AS (
  SELECT *,
    CASE WHEN followers_pct_change < 0 THEN '-' ELSE '' END
      || printf('%.2f', round(CAST(CAST(abs(followers_pct_change) AS VARCHAR) AS DECIMAL(38, 12)), 2)) AS pct_txt,
    CASE WHEN engagementrate < 0 THEN '-' ELSE '' END
      || printf('%.2f', round(CAST(CAST(abs(engagementrate) AS VARCHAR) AS DECIMAL(38, 12)), 2)) AS rate_txt
  FROM card)
SELECT name,
       CAST(rank AS VARCHAR) || '위' AS rank_text,
       CAST(followers_count AS VARCHAR) || '명' AS followers_text,
       CAST(followers_diff AS VARCHAR) || '명(' || pct_txt || '%)' AS followers_delta,
       rate_txt || '%' AS engagement_text
FROM fmt""")

LEADERBOARD = "WITH " + _SNAPSHOTS + """
SELECT CAST(row_number() OVER (ORDER BY rank ASC NULLS LAST, name) AS BIGINT) AS position,
       rank, name, followers_count, follows_count, media_count, like_count, comments_count,
       like_media_ratio, comments_media_ratio, engagementrate
FROM enriched WHERE date = (SELECT max(date) FROM snaps)"""

ACCOUNT_LOOKUP = ("WITH " + _SNAPSHOTS + ",\n" + _changes_cte(1)
                  + f"\nSELECT {_SUMMARY_COLS} FROM changes WHERE name = 'grape_and_glass'")

ACCOUNT_DATE_RANGE = ("WITH " + _SNAPSHOTS + ",\n" + _changes_cte(7)
                      + f"\nSELECT {_SUMMARY_COLS} FROM changes"
                      + " WHERE name IN ('vinoteca.daily', 'grape_and_glass', 'cellar_notes_kr')"
                      + " AND date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'")

TREND_SERIES = ("WITH " + _SNAPSHOTS + ",\n" + _changes_cte(1) + """,
r AS (SELECT * FROM changes WHERE date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30')
SELECT name, date, 'followers_count' AS metric, CAST(followers_count AS DOUBLE) AS value FROM r
UNION ALL SELECT name, date, 'engagementrate', engagementrate FROM r
UNION ALL SELECT name, date, 'followers_diff', CAST(followers_diff AS DOUBLE) FROM r
  WHERE followers_diff IS NOT NULL AND engagementrate_pct_change IS NOT NULL
UNION ALL SELECT name, date, 'engagementrate_pct_change', engagementrate_pct_change FROM r
  WHERE followers_diff IS NOT NULL AND engagementrate_pct_change IS NOT NULL""")

DISTINCT_COUNTS = "WITH " + _SNAPSHOTS + """
SELECT count(DISTINCT name) AS n_accounts, count(DISTINCT date) AS n_dates,
       count(DISTINCT date) - 1 AS max_period FROM snaps"""

DATE_BOUNDS = "WITH " + _SNAPSHOTS + """
SELECT name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_snapshots
FROM snaps GROUP BY ROLLUP (name)"""

ACCOUNT_ROSTER = """
WITH latest AS (
  SELECT name, arg_max(id, (date, loaded_at)) AS id FROM daily_summary GROUP BY name)
SELECT CAST(row_number() OVER (ORDER BY name) AS BIGINT) AS position, name, id FROM latest"""

ENGAGEMENT_RATE_QUANTILES = "WITH " + _SNAPSHOTS + """,
v AS (SELECT date, engagementrate AS x,
             row_number() OVER (PARTITION BY date ORDER BY engagementrate) AS pos,
             count(engagementrate) OVER (PARTITION BY date) AS n
      FROM enriched WHERE engagementrate IS NOT NULL),
d AS (SELECT DISTINCT date FROM enriched)
SELECT d.date, coalesce(max(v.n), 0) AS n,
       max(CASE WHEN v.pos = ceil(0.5 * v.n) THEN v.x END) AS p50,
       max(CASE WHEN v.pos = ceil(0.9 * v.n) THEN v.x END) AS p90
FROM d LEFT JOIN v ON d.date = v.date GROUP BY d.date"""

FOLLOWERS_PIVOT = "WITH " + _SNAPSHOTS + """,
dd AS (SELECT date, CAST(row_number() OVER (ORDER BY date DESC) - 1 AS INTEGER) AS d
       FROM (SELECT DISTINCT date FROM snaps) ORDER BY date DESC LIMIT 7)
SELECT name, """ + ", ".join(f"max(CASE WHEN d = {i} THEN followers_count END) AS followers_d{i}" for i in range(7)) + """
FROM snaps JOIN dd USING (date) GROUP BY name"""

NAME_ID_CONFLICTS = """
WITH pairs AS (
  SELECT id, name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows
  FROM (SELECT DISTINCT * FROM daily_summary) GROUP BY id, name),
flag AS (SELECT *, count(*) OVER (PARTITION BY id) AS ni, count(*) OVER (PARTITION BY name) AS nn FROM pairs)
SELECT id, name, first_date, last_date, n_rows FROM flag WHERE ni > 1 OR nn > 1"""

DATE_LABELS = """
SELECT DISTINCT date, strftime(date, '%Y년 %m월 %d일') AS label_kor, strftime(date, '%Y-%m-%d') AS label_dash
FROM daily_summary"""

WEEK_OF_MONTH = """
WITH d AS (SELECT DISTINCT date FROM daily_summary),
n AS (SELECT date, CAST(floor((day(date) - 1 - ((isodow(date) - 1) % 7)) / 7) + 1 AS INTEGER) AS week_number FROM d)
SELECT date, week_number,
       CAST(year(date) AS VARCHAR) || '년 ' || CAST(month(date) AS VARCHAR) || '월 '
         || CAST(week_number AS VARCHAR) || '주차' AS week_label
FROM n"""

SNAPSHOT_VALIDATION = """
WITH f AS (
  SELECT *, (coalesce(follows_count < 0, false) OR coalesce(followers_count < 0, false)
             OR coalesce(media_count < 0, false) OR coalesce(like_count < 0, false)
             OR coalesce(comments_count < 0, false) OR coalesce(length(trim(name)) = 0, true)) AS invalid
  FROM daily_summary),
v AS (SELECT name, date, loaded_at, invalid, count(*) AS n FROM f GROUP BY ALL),
k AS (SELECT *, max(CASE WHEN NOT invalid THEN loaded_at END) OVER (PARTITION BY name, date) AS lv FROM v),
r AS (
  SELECT name, date, loaded_at,
         CASE WHEN invalid THEN 'invalid' WHEN loaded_at < lv THEN 'superseded' ELSE 'repeat' END AS reason,
         CASE WHEN invalid OR loaded_at < lv THEN n ELSE n - 1 END AS n_rows
  FROM k)
SELECT name, date, loaded_at, reason, CAST(sum(n_rows) AS BIGINT) AS n_rows
FROM r WHERE n_rows > 0 GROUP BY name, date, loaded_at, reason"""

LATE_ROW_IMPACT = """
WITH w AS (
  SELECT report_date, max(written_at) AS written_at FROM report_log
  WHERE table_name = 'weekly_summary' AND status = 'ok' GROUP BY report_date)
SELECT w.report_date, w.written_at, count(*) AS n_late_rows, min(s.date) AS first_late_date
FROM w JOIN daily_summary s ON s.date <= w.report_date AND s.loaded_at > w.written_at
GROUP BY w.report_date, w.written_at"""

# Resolved posts: latest fetch date per permalink.
_POSTS = """
posts AS (
  SELECT * EXCLUDE (_r) FROM (
    SELECT *, row_number() OVER (PARTITION BY permalink ORDER BY date DESC) AS _r
    FROM latest_media) WHERE _r = 1)"""

_POST_COLS = ('permalink, media_id, name, "timestamp", date, like_count, comments_count, '
              'media_type, media_url, caption')

POST_ENGAGEMENT = """
WITH """ + _POSTS + """
SELECT permalink, name, like_count, comments_count, like_count + comments_count AS engagement FROM posts"""

POST_COUNTS = "WITH " + _POSTS + "\nSELECT name, count(DISTINCT permalink) AS n_posts FROM posts GROUP BY name"

POST_FEED = """
WITH """ + _POSTS + """
SELECT name,
       CAST(row_number() OVER (PARTITION BY name ORDER BY like_count DESC NULLS LAST, permalink) AS BIGINT) AS position,
       permalink, like_count, comments_count, "timestamp"
FROM posts"""

POST_PAGE = """
WITH """ + _POSTS + """,
mine AS (SELECT *, row_number() OVER (ORDER BY date DESC, "timestamp" DESC, permalink) AS pos
         FROM posts WHERE name = 'vinoteca.daily'),
o AS (SELECT least(10, greatest(count(*) - 3, 0)) AS k FROM mine)
SELECT CAST(pos AS BIGINT) AS position, permalink, "timestamp", media_type, like_count, comments_count, caption
FROM mine, o WHERE pos > o.k AND pos <= o.k + 3"""

MEDIA_DISPLAY = """
WITH """ + _POSTS + """
SELECT permalink, coalesce(media_url, 'about:blank#no-image') AS display_url,
       CASE WHEN media_type = 'VIDEO' THEN 'video' ELSE 'image' END AS display_kind
FROM posts"""

_WEEK = ("\"timestamp\" >= TIMESTAMP '2024-06-17 00:00:00' AND \"timestamp\" < TIMESTAMP '2024-06-24 00:00:00'")

POSTS_IN_WEEK = """
WITH """ + _POSTS + """
SELECT permalink, name, "timestamp", like_count, comments_count, like_count + comments_count AS engagement,
       media_type, caption
FROM posts WHERE """ + _WEEK

POSTS_WITH_FOLLOWERS = "WITH " + _SNAPSHOTS + ",\n" + _POSTS + """
SELECT p.permalink, p.name, p.like_count + p.comments_count AS engagement, s.followers_count,
       100 * (p.like_count + p.comments_count) / NULLIF(s.followers_count, 0) AS post_rate
FROM posts p JOIN snaps s ON s.name = p.name AND s.date = DATE '2024-06-24'
WHERE """ + _WEEK.replace('"timestamp"', 'p."timestamp"')

TOP_POSTS = "WITH " + _SNAPSHOTS + ",\n" + _POSTS + """,
rated AS (
  SELECT p.permalink, p.name, p.like_count, p.comments_count,
         100 * (p.like_count + p.comments_count) / NULLIF(s.followers_count, 0) AS post_rate
  FROM posts p JOIN snaps s ON s.name = p.name AND s.date = DATE '2024-06-24'
  WHERE """ + _WEEK.replace('"timestamp"', 'p."timestamp"') + """),
scoped AS (
  SELECT 'all' AS scope, * FROM rated WHERE post_rate IS NOT NULL
  UNION ALL SELECT 'target', * FROM rated WHERE post_rate IS NOT NULL AND name = 'vinoteca.daily'),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY scope ORDER BY post_rate DESC, permalink) AS BIGINT) AS position
  FROM scoped)
SELECT scope, position, permalink, name, like_count, comments_count, post_rate FROM ranked WHERE position <= 3"""

_RATED_ALL = """
rated AS (
  SELECT p.*, s.followers_count,
         CAST(date_trunc('week', CAST(p."timestamp" AS DATE)) AS DATE) + 7 AS report_date,
         100 * (p.like_count + p.comments_count) / NULLIF(s.followers_count, 0) AS post_rate
  FROM posts p JOIN snaps s ON s.name = p.name
   AND s.date = CAST(date_trunc('week', CAST(p."timestamp" AS DATE)) AS DATE) + 7)"""

WEEKLY_TOP_POSTS = "WITH " + _SNAPSHOTS + ",\n" + _POSTS + ",\n" + _RATED_ALL + """,
ranked AS (
  SELECT report_date, permalink, name, post_rate,
         CAST(row_number() OVER (PARTITION BY report_date ORDER BY post_rate DESC, permalink) AS BIGINT) AS position
  FROM rated WHERE post_rate IS NOT NULL
    AND report_date BETWEEN DATE '2024-01-08' AND DATE '2024-07-01')
SELECT report_date, position, permalink, name, post_rate FROM ranked WHERE position <= 3"""

POST_ENGAGEMENT_RATE = ("WITH " + _SNAPSHOTS + ",\n" + _POSTS + ",\n" + _RATED_ALL
                        + "\nSELECT permalink, report_date, post_rate FROM rated")

POSTS_OF_ACCOUNTS = "WITH " + _POSTS + """,
m AS (SELECT DISTINCT lower(trim(name)) AS name FROM account_groups WHERE group_name = 'core')
SELECT permalink, name, "timestamp", like_count, comments_count FROM posts WHERE name IN (SELECT name FROM m)"""

CSV_ROUND_TRIP = "WITH " + _POSTS + f"\nSELECT {_POST_COLS} FROM posts"

LATEST_POSTS = f"""
SELECT {_POST_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY permalink ORDER BY date DESC, fetched_at DESC) AS _r
  FROM media_fetches) WHERE _r = 1"""

LATEST_MEDIA_MERGE = "WITH " + _POSTS + f""",
landed AS ({LATEST_POSTS}),
both_ AS (SELECT {_POST_COLS}, 0 AS src FROM posts UNION ALL SELECT {_POST_COLS}, 1 FROM landed)
SELECT {_POST_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY permalink ORDER BY date DESC, src DESC) AS _r FROM both_)
WHERE _r = 1"""

_ROLLUP = """
acct AS (
  SELECT * EXCLUDE (_r) FROM (
    SELECT *, row_number() OVER (PARTITION BY name, date ORDER BY fetched_at DESC) AS _r
    FROM account_snapshots) WHERE _r = 1),
pf AS (
  SELECT * EXCLUDE (_r) FROM (
    SELECT *, row_number() OVER (PARTITION BY permalink, date ORDER BY fetched_at DESC) AS _r
    FROM media_fetches) WHERE _r = 1),
sums AS (SELECT name, date, sum(like_count) AS l, sum(comments_count) AS c FROM pf GROUP BY name, date),
rollup_ AS (
  SELECT a.id, a.name, a.date, a.follows_count, a.followers_count, a.media_count,
         CAST(coalesce(s.l, 0) AS BIGINT) AS like_count, CAST(coalesce(s.c, 0) AS BIGINT) AS comments_count,
         a.profile_picture_url, a.biography, a.website
  FROM acct a LEFT JOIN sums s ON s.name = a.name AND s.date = a.date)"""

_DAILY_COLS = ("id, name, date, follows_count, followers_count, media_count, like_count, comments_count, "
               "profile_picture_url, biography, website")

DAILY_ROLLUP = "WITH " + _ROLLUP + f"\nSELECT {_DAILY_COLS} FROM rollup_"

INCREMENTAL_REFRESH = "WITH " + _SNAPSHOTS + ",\n" + _ROLLUP + f"""
SELECT {_DAILY_COLS} FROM rollup_
UNION ALL
SELECT {_DAILY_COLS} FROM snaps s
WHERE NOT EXISTS (SELECT 1 FROM rollup_ r WHERE r.name = s.name AND r.date = s.date)"""

SNAPSHOT_STREAM_DEDUP = """
SELECT id, name, date, fetched_at, follows_count, followers_count, media_count,
       profile_picture_url, biography, website FROM (
  SELECT *, row_number() OVER (PARTITION BY name, date ORDER BY fetched_at DESC) AS _r
  FROM account_snapshots) WHERE _r = 1"""

FETCH_FRESHNESS = """
WITH f AS (SELECT DISTINCT * FROM media_fetches),
d AS (SELECT *, epoch_us(fetched_at) - epoch_us(CAST(date AS TIMESTAMP)) AS delay FROM f)
SELECT date, count(*) AS n_rows, count(DISTINCT permalink) AS n_posts,
       count(*) FILTER (WHERE delay >= 86400000000) AS n_late,
       max(delay) / 3600000000.0 AS max_delay_hours
FROM d GROUP BY date"""

# Group members: names trimmed and lower-cased, once per group.
_MEMBERS = "members AS (SELECT DISTINCT group_name, lower(trim(name)) AS name FROM account_groups)"

PEER_ACCOUNTS = "WITH " + _MEMBERS + """
SELECT DISTINCT 'all' AS scope, name FROM daily_summary WHERE name <> 'grape_and_glass'
UNION ALL
SELECT 'core', name FROM members WHERE group_name = 'core' AND name <> 'grape_and_glass'"""

_ROLES = """
roles AS (
  SELECT 'focus' AS role, 'grape_and_glass' AS name
  UNION ALL SELECT 'peer', name FROM members WHERE group_name = 'core' AND name <> 'grape_and_glass')"""

COMPARISON_SET = ("WITH " + _SNAPSHOTS + ",\n" + _MEMBERS + ",\n" + _ROLES
                  + "\nSELECT r.role, r.name, s.date, s.followers_count FROM roles r JOIN snaps s ON s.name = r.name")

ACCOUNT_TREND_COMPARE = ("WITH " + _SNAPSHOTS + ",\n" + _changes_cte(7) + ",\n" + _MEMBERS + ",\n" + _ROLES
                         + """
SELECT r.role, r.name, c.date, c.followers_count, c.followers_diff, c.followers_pct_change
FROM roles r JOIN changes c ON c.name = r.name
WHERE c.date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'""")

_LATEST = "latest AS (SELECT * FROM enriched WHERE date = (SELECT max(date) FROM snaps))"

GROUP_ROLLUP = "WITH " + _SNAPSHOTS + ",\n" + _MEMBERS + ",\n" + _LATEST + """
SELECT m.group_name, count(*) AS n_accounts, CAST(sum(l.followers_count) AS BIGINT) AS followers_sum,
       CAST(sum(l.like_count) AS BIGINT) AS likes_sum, avg(l.engagementrate) AS avg_engagementrate
FROM latest l JOIN members m ON m.name = l.name GROUP BY m.group_name
UNION ALL
SELECT NULL, count(*), CAST(sum(followers_count) AS BIGINT), CAST(sum(like_count) AS BIGINT),
       avg(engagementrate) FROM latest"""

GROUP_LEADERBOARD = "WITH " + _SNAPSHOTS + ",\n" + _MEMBERS + ",\n" + _LATEST + """
SELECT m.group_name, l.name,
       CAST(row_number() OVER (PARTITION BY m.group_name ORDER BY l.rank ASC NULLS LAST, l.name) AS BIGINT)
         AS group_position,
       l.rank, l.followers_count, l.engagementrate
FROM latest l JOIN members m ON m.name = l.name"""

WEEKDAY_SAMPLE = ("WITH " + _SNAPSHOTS + ",\n" + _changes_cte(7)
                  + f"\nSELECT {_WEEKLY_COLS} FROM changes WHERE isodow(date) = 1")

REPORT_DATE_SLICE = ("WITH " + _SNAPSHOTS + ",\n" + _changes_cte(7)
                     + f"\nSELECT {_WEEKLY_COLS} FROM changes WHERE date = DATE '2024-06-24'")

WEEKLY_SUMMARY_REFRESH = WEEKDAY_SAMPLE

_MOVERS_LONG = """
weekly AS (SELECT * FROM changes WHERE isodow(date) = 1),
long AS (
  SELECT date, 'followers' AS metric, name, CAST(followers_count AS DOUBLE) AS value,
         CAST(followers_diff AS DOUBLE) AS diff, followers_pct_change AS pct_change FROM weekly
  UNION ALL SELECT date, 'engagementrate', name, engagementrate, engagementrate_diff,
         engagementrate_pct_change FROM weekly
  UNION ALL SELECT date, 'media', name, CAST(media_count AS DOUBLE), CAST(media_diff AS DOUBLE),
         media_pct_change FROM weekly)"""

BEST_WORST_MOVERS = ("WITH " + _SNAPSHOTS + ",\n" + _changes_cte(7) + "," + _MOVERS_LONG + """,
q AS (SELECT * FROM long WHERE pct_change IS NOT NULL),
b AS (SELECT *, row_number() OVER (PARTITION BY date, metric ORDER BY pct_change DESC, name) AS rb,
             row_number() OVER (PARTITION BY date, metric ORDER BY pct_change ASC, name) AS rw FROM q)
SELECT date, metric, 'best' AS kind, name, value, diff, pct_change FROM b WHERE rb = 1
UNION ALL
SELECT date, metric, 'worst', name, value, diff, pct_change FROM b WHERE rw = 1""")

WEEKLY_SPOTLIGHT = ("WITH " + _SNAPSHOTS + ",\n" + _changes_cte(7) + "," + _MOVERS_LONG + """,
day AS (SELECT * FROM long WHERE date = DATE '2024-06-24'),
q AS (SELECT * FROM day WHERE pct_change IS NOT NULL),
b AS (SELECT *, row_number() OVER (PARTITION BY metric ORDER BY pct_change DESC, name) AS rb,
             row_number() OVER (PARTITION BY metric ORDER BY pct_change ASC, name) AS rw FROM q)
SELECT metric, 'target' AS role, name, value, diff, pct_change FROM day WHERE name = 'vinoteca.daily'
UNION ALL SELECT metric, 'best', name, value, diff, pct_change FROM b WHERE rb = 1
UNION ALL SELECT metric, 'worst', name, value, diff, pct_change FROM b WHERE rw = 1""")



def _two_decimals(c: str) -> str:
    return (f"CASE WHEN {c} < 0 THEN '-' ELSE '' END || "
            f"printf('%.2f', round(CAST(CAST(abs({c}) AS VARCHAR) AS DECIMAL(38, 12)), 2))")


def _whole(c: str) -> str:
    return f"CAST(CAST({c} AS BIGINT) AS VARCHAR)"


_FIGURE_TEXTS = f"""
CASE WHEN metric = 'rank' THEN {_whole('value')} || '위'
     WHEN metric = 'engagementrate' THEN {_two_decimals('value')} || '%'
     WHEN metric IN ('followers', 'follows') THEN {_whole('value')} || '명'
     ELSE {_whole('value')} || '개' END AS value_text,
CASE WHEN metric = 'rank' THEN {_whole('diff')} || '위'
     WHEN metric = 'engagementrate' THEN {_two_decimals('diff')} || 'pp(' || {_two_decimals('pct_change')} || '%)'
     ELSE {_whole('diff')} || CASE WHEN metric IN ('followers', 'follows') THEN '명(' ELSE '개(' END
          || {_two_decimals('pct_change')} || '%)' END AS delta_text"""

STATUS_CARD_TEXTS = ("WITH " + _SNAPSHOTS + ",\n" + _changes_cte(1) + ",\nfigures AS (" + " UNION ALL ".join(
    f"SELECT name, date, '{_stem(m)}' AS metric, CAST({m} AS DOUBLE) AS value, CAST({_stem(m)}_diff AS DOUBLE) AS diff, "
    f"{_stem(m)}_pct_change AS pct_change FROM changes" for m in (*_COUNTERS, "rank", "engagementrate"))
    + ")\nSELECT name, metric, " + _FIGURE_TEXTS + " FROM figures WHERE date = (SELECT max(date) FROM snaps)")

WEEKLY_REPORT_CARDS = ("WITH " + _SNAPSHOTS + ",\n" + _changes_cte(7) + "," + _MOVERS_LONG + """,
q AS (SELECT * FROM long WHERE pct_change IS NOT NULL),
b AS (SELECT *, row_number() OVER (PARTITION BY date, metric ORDER BY pct_change DESC, name) AS rb,
             row_number() OVER (PARTITION BY date, metric ORDER BY pct_change ASC, name) AS rw FROM q),
cards AS (
  SELECT date, metric, 'target' AS role, '본 계정' AS header, name, value, diff, pct_change
  FROM long WHERE name = 'vinoteca.daily'
  UNION ALL SELECT date, metric, 'best', 'Weekly Best', name, value, diff, pct_change FROM b WHERE rb = 1
  UNION ALL SELECT date, metric, 'worst', 'Weekly Worst', name, value, diff, pct_change FROM b WHERE rw = 1),
weeks AS (""" + WEEK_OF_MONTH + ")\nSELECT date, metric, role, week_label, header, name, " + _FIGURE_TEXTS
    + " FROM cards JOIN weeks USING (date)")

REPORT_COMPARISON_CHARTS = ("WITH " + _SNAPSHOTS + ",\n" + _changes_cte(7) + ",\nvals AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, date, name, CAST({c} AS DOUBLE) AS value FROM changes"
    for c in ("followers_count", "followers_diff", "engagementrate", "engagementrate_pct_change", "media_count",
              "media_diff")) + """)
SELECT feature, date, name, CAST(row_number() OVER (
         PARTITION BY feature, date ORDER BY value ASC NULLS LAST, name) AS BIGINT) AS position, value
FROM vals WHERE date IN (DATE '2024-06-24', DATE '2024-06-17')""")

POST_BROWSER = """
WITH """ + _POSTS + """
SELECT permalink, name, count(*) OVER (PARTITION BY name) AS n_posts,
       row_number() OVER (PARTITION BY name ORDER BY date DESC, "timestamp" DESC, permalink) AS newest_position,
       row_number() OVER (PARTITION BY name ORDER BY like_count DESC NULLS LAST, permalink) AS liked_position,
       row_number() OVER (PARTITION BY name ORDER BY comments_count DESC NULLS LAST, permalink) AS commented_position,
       strftime("timestamp", '%Y년 %m월 %d일') AS upload_label,
       coalesce(media_url, 'about:blank#no-image') AS display_url,
       CASE WHEN media_type = 'VIDEO' THEN 'video' ELSE 'image' END AS display_kind,
       like_count, comments_count, caption
FROM posts"""

LANDING_RECONCILIATION = "WITH " + _SNAPSHOTS + ",\n" + _ROLLUP + ",\nboth_sides AS (" + " UNION ALL ".join(f"""
  SELECT coalesce(s.date, r.date) AS date, '{c}' AS counter, s.name AS sn, r.name AS rn, s.{c} AS a, r.{c} AS b
  FROM snaps s FULL JOIN rollup_ r ON r.name = s.name AND r.date = s.date""" for c in _COUNTERS) + """)
SELECT date, counter, count(*) FILTER (rn IS NULL) AS n_only_stored, count(*) FILTER (sn IS NULL) AS n_only_landed,
       count(*) FILTER (sn IS NOT NULL AND rn IS NOT NULL) AS n_both,
       count(*) FILTER (sn IS NOT NULL AND rn IS NOT NULL AND a IS NOT DISTINCT FROM b) AS n_equal,
       count(*) FILTER (sn IS NOT NULL AND rn IS NOT NULL AND (a IS NULL) <> (b IS NULL)) AS n_one_null,
       count(*) FILTER (a <> b) AS n_differ,
       CAST(sum(a) FILTER (b IS NOT NULL) AS BIGINT) AS stored_sum,
       CAST(sum(b) FILTER (a IS NOT NULL) AS BIGINT) AS landed_sum, max(abs(a - b)) AS max_abs_diff
FROM both_sides GROUP BY date, counter HAVING count(sn) > 0 AND count(rn) > 0"""

WEEK_OVER_WEEK = "WITH " + _SNAPSHOTS + """
SELECT name, date, rank, followers_count, media_count, engagementrate FROM enriched
WHERE date IN (DATE '2024-06-24', DATE '2024-06-17')
  AND name IN ('vinoteca.daily', 'grape_and_glass', 'cellar_notes_kr')"""

CHANGE_DIRECTION = ("WITH " + _SNAPSHOTS + ",\n" + _changes_cte(7) + """
SELECT name, followers_diff,
       CASE WHEN followers_diff > 0 THEN '증가하였습니다.' WHEN followers_diff < 0 THEN '감소하였습니다.'
            WHEN followers_diff = 0 THEN '로 변동이 없었습니다.' END AS direction
FROM changes WHERE date = DATE '2024-06-24'""")

WEEKLY_SUMMARY_EXPORT = ("WITH " + _SNAPSHOTS + ",\n" + _changes_cte(7)
                         + "\nSELECT CAST(row_number() OVER (ORDER BY rank ASC NULLS LAST, name) AS BIGINT) AS position, "
                         + _WEEKLY_COLS + " FROM changes WHERE date = DATE '2024-06-24'")

WEEKLY_MEDIA_EXPORT = "WITH " + _POSTS + """
SELECT name, permalink, media_type, like_count, comments_count, like_count + comments_count AS engagement,
       "timestamp", caption
FROM posts WHERE """ + _WEEK

_CALENDAR = """
calendar AS (
  SELECT CAST(d AS DATE) AS report_date
  FROM generate_series(TIMESTAMP '2022-10-03', TIMESTAMP '2024-07-01', INTERVAL 7 DAY) t(d))"""

MISSING_REPORT_WEEKS = "WITH " + _CALENDAR + """,
t AS (SELECT * FROM (VALUES ('weekly_summary'), ('weekly_media')) v(table_name))
SELECT c.report_date, t.table_name FROM calendar c, t
WHERE NOT EXISTS (SELECT 1 FROM report_log l WHERE l.report_date = c.report_date
                  AND l.table_name = t.table_name AND l.status = 'ok')"""

WEEKLY_MEDIA_REFRESH = "WITH " + _POSTS + ",\n" + _CALENDAR + """
SELECT * FROM (
  SELECT CAST(date_trunc('week', CAST("timestamp" AS DATE)) AS DATE) + 7 AS report_date,
         permalink, name, "timestamp", date, like_count, comments_count,
         like_count + comments_count AS engagement, media_type, media_url, caption
  FROM posts)
WHERE report_date IN (SELECT report_date FROM calendar)"""

# Exact definitions of the approximate jobs (their results may deviate within
# the documented error and are checked with a tolerance, not for equality).
APPROX_WEEKLY_POSTERS_EXACT = "WITH " + _POSTS + """
SELECT * FROM (
  SELECT CAST(date_trunc('week', CAST("timestamp" AS DATE)) AS DATE) + 7 AS report_date,
         count(DISTINCT name) AS posters, count(DISTINCT permalink) AS posts
  FROM posts GROUP BY 1)
WHERE report_date BETWEEN DATE '2024-01-08' AND DATE '2024-07-01'"""

WEEKLY_POST_ACTIVITY = "WITH " + _SNAPSHOTS + ",\n" + _POSTS + """,
w AS (
  SELECT name, CAST(date_trunc('week', CAST("timestamp" AS DATE)) AS DATE) + 7 AS report_date,
         count(DISTINCT permalink) AS n_posts, sum(like_count + comments_count) AS engagement_sum,
         count(like_count + comments_count) AS rated
  FROM posts GROUP BY ALL)
SELECT w.name, w.report_date, w.n_posts, CAST(w.engagement_sum AS BIGINT) AS engagement_sum, s.followers_count,
       CASE WHEN w.rated > 0 THEN 100 * w.engagement_sum / NULLIF(w.rated * s.followers_count, 0) END
         AS avg_post_rate
FROM w LEFT JOIN snaps s ON s.name = w.name AND s.date = w.report_date
WHERE w.report_date BETWEEN DATE '2024-01-08' AND DATE '2024-07-01'"""

FOLLOWER_TIER_ROLLUP = "WITH " + _SNAPSHOTS + ",\n" + _LATEST + """,
t AS (SELECT *, CASE WHEN followers_count >= 0 THEN length(CAST(followers_count AS VARCHAR)) - 1 END AS tier
      FROM latest)
SELECT tier, CAST(0 AS INTEGER) AS level, count(*) AS n_accounts,
       CAST(sum(followers_count) AS BIGINT) AS followers_sum, max(followers_count) AS followers_max,
       CAST(sum(like_count) AS BIGINT) AS likes_sum, avg(engagementrate) AS avg_engagementrate
FROM t GROUP BY tier
UNION ALL
SELECT NULL, 1, count(*), CAST(sum(followers_count) AS BIGINT), max(followers_count),
       CAST(sum(like_count) AS BIGINT), avg(engagementrate) FROM t"""

SCAN_TABLE = "SELECT * FROM daily_summary"

SCAN_QUERY = """
SELECT * FROM latest_media
WHERE "timestamp" >= TIMESTAMP '2024-06-17 00:00:00' AND "timestamp" < TIMESTAMP '2024-06-24 00:00:00'"""

SINK_APPEND = ("WITH " + _SNAPSHOTS + ",\n" + _changes_cte(7)
               + f"\nSELECT {_WEEKLY_COLS} FROM changes WHERE isodow(date) = 1"
               + " AND date = (SELECT max(date) FROM changes WHERE isodow(date) = 1)")

NORMALIZE_TIMES = "SELECT * FROM latest_media"

SELECT_METRICS = ("WITH " + _SNAPSHOTS + "\nSELECT name, date, "
                  + ", ".join([*_COUNTERS, *_DERIVED]) + " FROM enriched")

SELECT_NUMERIC = "WITH " + _SNAPSHOTS + "\nSELECT name, date, " + ", ".join(_COUNTERS) + " FROM snaps"

# Localised display names of the change summary's columns.
_LOCALISED = {
    "name": "이름", "date": "날짜", "follows_count": "팔로우 수", "followers_count": "팔로워 수",
    "media_count": "게시물 수", "like_count": "좋아요 수", "comments_count": "댓글 수", "rank": "순위",
    "engagementrate": "참여도", "like_media_ratio": "게시물 당 좋아요", "comments_media_ratio": "게시물 당 댓글",
    "follows_diff": "팔로우 증감(수)", "followers_diff": "팔로워 증감(수)", "media_diff": "게시물 증감(수)",
    "like_diff": "좋아요 증감(수)", "comments_diff": "댓글 증감(수)", "rank_diff": "순위 증감(수)",
    "engagementrate_diff": "참여도 증감(수)", "like_media_ratio_diff": "게시물 당 좋아요 증감(수)",
    "comments_media_ratio_diff": "게시물 당 댓글 증감(수)", "follows_pct_change": "팔로우 증감(%)",
    "followers_pct_change": "팔로워 증감(%)", "media_pct_change": "게시물 증감(%)",
    "like_pct_change": "좋아요 증감(%)", "comments_pct_change": "댓글 증감(%)",
    "rank_pct_change": "순위 증감(%)", "engagementrate_pct_change": "참여도 증감(%)",
    "like_media_ratio_pct_change": "게시물 당 좋아요 증감(%)",
    "comments_media_ratio_pct_change": "게시물 당 댓글 증감(%)",
}

LOCALIZE_COLUMNS = ("WITH " + _SNAPSHOTS + ",\n" + _changes_cte(1) + "\nSELECT "
                    + ", ".join(f'{c} AS "{_LOCALISED[c]}"' for c in _SUMMARY_COLS.split(", "))
                    + " FROM changes")

PROJECT_COLUMNS = "WITH " + _SNAPSHOTS + """
SELECT rank, name, followers_count, follows_count, media_count, like_count, comments_count,
       like_media_ratio, comments_media_ratio, engagementrate
FROM enriched WHERE date = (SELECT max(date) FROM snaps)"""

DROP_NULL_CHANGES = ("WITH " + _SNAPSHOTS + ",\n" + _changes_cte(1)
                     + f"\nSELECT {_SUMMARY_COLS} FROM changes"
                     + " WHERE followers_diff IS NOT NULL AND engagementrate_pct_change IS NOT NULL")

ATTACH_CHANGES = ("WITH " + _SNAPSHOTS + ",\n" + _changes_cte(1)
                  + f"\nSELECT {_SUMMARY_COLS}, id, profile_picture_url, biography, website, loaded_at FROM changes")

DISTINCT_VALUES = "SELECT DISTINCT date FROM daily_summary"

GRID_GROUP = "WITH " + _SNAPSHOTS + ",\n" + _MEMBERS + ",\n" + _LATEST + """,
t AS (SELECT l.*, m.group_name,
             CASE WHEN followers_count >= 0 THEN length(CAST(followers_count AS VARCHAR)) - 1 END AS tier
      FROM latest l JOIN members m ON m.name = l.name)
SELECT group_name, tier, count(*) AS n_rows,
       CAST(sum(followers_count) AS BIGINT) AS followers_count_sum, avg(followers_count) AS followers_count_avg,
       min(followers_count) AS followers_count_min, max(followers_count) AS followers_count_max,
       sum(engagementrate) AS engagementrate_sum, avg(engagementrate) AS engagementrate_avg,
       min(engagementrate) AS engagementrate_min, max(engagementrate) AS engagementrate_max,
       CAST(GROUPING(group_name, tier) AS BIGINT) AS level
FROM t GROUP BY GROUPING SETS ((group_name, tier), (group_name))
UNION ALL
SELECT NULL, NULL, count(*), CAST(sum(followers_count) AS BIGINT), avg(followers_count),
       min(followers_count), max(followers_count), sum(engagementrate), avg(engagementrate),
       min(engagementrate), max(engagementrate), 3
FROM latest"""

GRID_PIVOT = "WITH " + _POSTS + """
SELECT name, count(*) FILTER (WHERE media_type = 'IMAGE') AS image,
       count(*) FILTER (WHERE media_type = 'VIDEO') AS video,
       count(*) FILTER (WHERE media_type = 'CAROUSEL_ALBUM') AS carousel_album,
       count(*) FILTER (WHERE media_type NOT IN ('IMAGE', 'VIDEO', 'CAROUSEL_ALBUM')) AS other
FROM posts GROUP BY name"""

ORDERED_COMPARISON = "WITH " + _SNAPSHOTS + """
SELECT CAST(row_number() OVER (ORDER BY date, followers_count ASC NULLS LAST, name) AS BIGINT) AS position,
       name, date, rank, followers_count, media_count, engagementrate FROM enriched
WHERE date IN (DATE '2024-06-24', DATE '2024-06-17')
  AND name IN ('vinoteca.daily', 'grape_and_glass', 'cellar_notes_kr')"""

REPORT_CALENDAR = """
SELECT CAST(d AS DATE) AS report_date, CAST(d AS DATE) - 7 AS start
FROM generate_series(TIMESTAMP '2022-10-03',
                     CAST((SELECT max(date) FROM daily_summary) AS TIMESTAMP), INTERVAL 7 DAY) t(d)"""

SNAPSHOT_GAPS = "WITH " + _SNAPSHOTS + """,
g AS (SELECT name, date,
             date - lag(date) OVER (PARTITION BY name ORDER BY date) AS gap,
             date - lag(date, 7) OVER (PARTITION BY name ORDER BY date) AS span
      FROM snaps)
SELECT name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_snapshots,
       CAST(max(date) - min(date) + 1 - count(*) AS BIGINT) AS missing_days,
       CAST(max(gap) AS BIGINT) AS max_gap_days, count(*) FILTER (WHERE span > 7) AS long_lags
FROM g GROUP BY name"""

HASHTAG_PERFORMANCE = ("WITH " + _SNAPSHOTS + ",\n" + _POSTS + ",\n" + _RATED_ALL + r""",
tags AS (SELECT DISTINCT permalink, name, lower(tag) AS hashtag FROM (
           SELECT permalink, name,
                  unnest(regexp_extract_all(caption, '#([\p{L}\p{Nd}_][\p{L}\p{M}\p{Nd}_]*)', 1)) AS tag
           FROM posts))
SELECT hashtag, count(*) AS n_posts, count(DISTINCT t.name) AS n_accounts, count(post_rate) AS n_rated,
       avg(post_rate) AS mean_post_rate
FROM tags t LEFT JOIN (SELECT permalink, post_rate FROM rated) r USING (permalink) GROUP BY hashtag""")

LEADERBOARD_PIVOT = "WITH " + _SNAPSHOTS + ",\n" + _MEMBERS + ",\n" + _LATEST + """,
t AS (SELECT m.group_name, followers_count AS f, engagementrate AS r FROM latest l JOIN members m ON m.name = l.name
      UNION ALL SELECT NULL, followers_count, engagementrate FROM latest)
SELECT group_name, count(*) AS n_accounts, count(*) FILTER (WHERE f < 1000) AS n_s,
       count(*) FILTER (WHERE f BETWEEN 1000 AND 9999) AS n_m,
       count(*) FILTER (WHERE f BETWEEN 10000 AND 99999) AS n_l,
       count(*) FILTER (WHERE f >= 100000) AS n_xl, count(*) FILTER (WHERE f IS NULL) AS n_unknown,
       avg(r) FILTER (WHERE f < 1000) AS rate_s, avg(r) FILTER (WHERE f BETWEEN 1000 AND 9999) AS rate_m,
       avg(r) FILTER (WHERE f BETWEEN 10000 AND 99999) AS rate_l, avg(r) FILTER (WHERE f >= 100000) AS rate_xl
FROM t GROUP BY group_name"""

_CURRENT_NAMES = """
current_names AS (
  SELECT id, name AS current_name FROM (
    SELECT id, name, row_number() OVER (PARTITION BY id ORDER BY date DESC, loaded_at DESC, name DESC) AS _r
    FROM daily_summary) WHERE _r = 1)"""

ACCOUNT_RENAME_REPAIR = "WITH " + _CURRENT_NAMES + """
SELECT id, date, current_name AS name, name AS stored_name, follows_count, followers_count, media_count,
       like_count, comments_count, profile_picture_url, biography, website
FROM (SELECT *, row_number() OVER (PARTITION BY id, date ORDER BY loaded_at DESC, name DESC) AS _r
      FROM daily_summary) JOIN current_names USING (id)
WHERE _r = 1"""

# Posts, written beside the snapshots by the same job.
RENAMED_POSTS = "WITH " + _CURRENT_NAMES + """,
owners AS (SELECT name, min(id) AS id FROM daily_summary GROUP BY name HAVING count(DISTINCT id) = 1)
SELECT p.* REPLACE (coalesce(c.current_name, p.name) AS name)
FROM latest_media p LEFT JOIN owners o ON o.name = p.name LEFT JOIN current_names c ON c.id = o.id"""


def _weekly_media(posts: str) -> str:
    return f"""
SELECT * FROM (
  SELECT CAST(date_trunc('week', CAST("timestamp" AS DATE)) AS DATE) + 7 AS report_date,
         permalink, name, "timestamp", date, like_count, comments_count,
         like_count + comments_count AS engagement, media_type, media_url, caption
  FROM ({posts}))
WHERE report_date BETWEEN DATE '2022-10-03' AND DATE '2024-07-15'"""


WEEKLY_MEDIA_STREAM = _weekly_media(LATEST_MEDIA_MERGE)


def _table_changes(name: str, keys: str, before: str, after: str) -> str:
    return f"""
SELECT '{name}' AS table_name, (SELECT count(*) FROM ({before})) AS n_before,
       (SELECT count(*) FROM ({after})) AS n_after,
       (SELECT count(*) FROM (SELECT {keys} FROM ({after}) EXCEPT SELECT {keys} FROM ({before}))) AS n_inserted,
       (SELECT count(*) FROM (SELECT * FROM ({after}) EXCEPT SELECT * FROM ({before})))
       - (SELECT count(*) FROM (SELECT {keys} FROM ({after}) EXCEPT SELECT {keys} FROM ({before}))) AS n_changed"""


_DAILY_BEFORE = f"WITH {_SNAPSHOTS} SELECT {_DAILY_COLS} FROM snaps"
_POSTS_BEFORE = f"WITH {_POSTS} SELECT {_POST_COLS} FROM posts"

DAILY_RUN = (
    f"WITH refreshed AS MATERIALIZED (SELECT *, 0 AS loaded_at FROM ({INCREMENTAL_REFRESH}))"
    + "\nUNION ALL".join([
        _table_changes("daily_summary", "name, date", _DAILY_BEFORE, f"SELECT {_DAILY_COLS} FROM refreshed"),
        _table_changes("latest_media", "permalink", _POSTS_BEFORE, LATEST_MEDIA_MERGE),
        _table_changes("weekly_summary", "name, date", WEEKDAY_SAMPLE,
                       WEEKDAY_SAMPLE.replace("daily_summary", "refreshed")),
        _table_changes("weekly_media", "permalink", _weekly_media(_POSTS_BEFORE), WEEKLY_MEDIA_STREAM)]))

STORED_CHANGES = (
    f"WITH refreshed AS MATERIALIZED (SELECT *, 0 AS loaded_at FROM ({INCREMENTAL_REFRESH})),\n"
    + f"before AS ({CHANGE_SUMMARY}),\nafter AS (" + CHANGE_SUMMARY.replace("daily_summary", "refreshed") + """),
altered AS (SELECT * FROM after EXCEPT SELECT * FROM before)
SELECT name, date, CASE WHEN EXISTS (SELECT 1 FROM before b WHERE b.name = a.name AND b.date = a.date)
                        THEN 'updated' ELSE 'inserted' END AS action,
       rank, engagementrate, followers_diff, followers_pct_change, rank_diff
FROM altered a""")

SAME_BUSINESS = r"""
WITH RECURSIVE profiles AS (
  SELECT id, name, website, profile_picture_url FROM daily_summary
  UNION SELECT id, name, website, profile_picture_url FROM account_snapshots),
held AS (
  SELECT id, 'n' AS kind, name AS value FROM profiles
  UNION SELECT id, 'p', profile_picture_url FROM profiles
  UNION SELECT id, 'w', regexp_replace(regexp_replace(regexp_replace(
          lower(trim(website, E' \t\n\v\f\r')), '^https?://', ''), '\?.*', '', 's'), '/+$', '') FROM profiles),
useful AS (SELECT kind, value FROM held WHERE value <> '' GROUP BY kind, value HAVING count(*) <= 20),
links AS (
  SELECT DISTINCT a.id AS a, b.id AS b FROM held a JOIN useful USING (kind, value) JOIN held b USING (kind, value)),
reach AS (SELECT DISTINCT id AS a, id AS b FROM profiles UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
business AS (SELECT a AS id, min(b) AS business_id FROM reach GROUP BY a)
SELECT id, business_id, count(*) OVER (PARTITION BY business_id) AS n_ids FROM business"""

POST_RATE_AT_UPLOAD = "WITH " + _SNAPSHOTS + ",\n" + _POSTS + """,
known AS (SELECT name, date, followers_count, date + INTERVAL 9 HOUR AS fetched FROM snaps
          WHERE followers_count IS NOT NULL)
SELECT p.permalink, p.name, p."timestamp", k.date AS snapshot_date, k.followers_count,
       100 * (p.like_count + p.comments_count) / NULLIF(k.followers_count, 0) AS post_rate
FROM posts p LEFT JOIN known k ON k.name = p.name AND k.fetched = (
  SELECT max(fetched) FROM known e WHERE e.name = p.name AND e.fetched <= p."timestamp")"""

# The repaired value at i is the greatest, over starts up to i, of the least mean over ends from i on.
ENGAGEMENT_HALF_LIFE = """
WITH newest AS (
  SELECT media_id, name, CAST("timestamp" AS DATE) AS uploaded FROM (
    SELECT *, row_number() OVER (PARTITION BY media_id ORDER BY date DESC, fetched_at DESC) AS _r FROM media_fetches)
  WHERE _r = 1),
days AS (
  SELECT media_id, date, like_count + comments_count AS e FROM (
    SELECT *, row_number() OVER (PARTITION BY media_id, date ORDER BY fetched_at DESC) AS _r
    FROM media_fetches WHERE like_count + comments_count IS NOT NULL) WHERE _r = 1),
aged AS (
  SELECT media_id, name, date - uploaded AS age, e, row_number() OVER w AS i,
         sum(e) OVER (w ROWS UNBOUNDED PRECEDING) AS upto
  FROM days JOIN newest USING (media_id) WHERE date >= uploaded WINDOW w AS (PARTITION BY media_id ORDER BY date)),
means AS (
  SELECT a.media_id, a.i AS j, b.i AS k, (b.upto - a.upto + a.e) / (b.i - a.i + 1) AS m
  FROM aged a JOIN aged b ON a.media_id = b.media_id AND a.i <= b.i),
lows AS (
  SELECT media_id, j, k AS i, min(m) OVER (PARTITION BY media_id, j ORDER BY k DESC ROWS UNBOUNDED PRECEDING) AS low
  FROM means),
repaired AS (
  SELECT media_id, i, a.name, a.age, l.v, lag(l.v) OVER w AS v0, lag(a.age) OVER w AS age0
  FROM aged a JOIN (SELECT media_id, i, max(low) AS v FROM lows GROUP BY media_id, i) l USING (media_id, i)
  WINDOW w AS (PARTITION BY media_id ORDER BY i)),
totals AS (
  SELECT media_id, any_value(name) AS name, count(*) AS n_ages, CAST(max(age) AS BIGINT) AS last_age, max(v) AS final
  FROM repaired GROUP BY media_id),
reached AS (
  SELECT media_id, min(CASE WHEN v0 IS NULL AND v = final / 2 THEN age
                            WHEN v0 < final / 2 AND v >= final / 2
                            THEN age0 + (final / 2 - v0) / (v - v0) * (age - age0) END) AS half_life
  FROM repaired JOIN (SELECT media_id, final FROM totals) USING (media_id) GROUP BY media_id)
SELECT media_id, name, n_ages, last_age, CAST(final AS DOUBLE) AS final_engagement,
       CASE WHEN final > 0 THEN CAST(half_life AS DOUBLE) END AS half_life_days
FROM totals JOIN reached USING (media_id)"""

SILENT_ACCOUNTS = """
WITH days AS (SELECT id, date, arg_max(name, fetched_at) AS name FROM account_snapshots GROUP BY id, date),
next AS (SELECT *, lead(date) OVER (PARTITION BY id ORDER BY date) AS resumed_on FROM days),
gaps AS (SELECT *, COALESCE(resumed_on, (SELECT max(date) + 1 FROM days)) - date - 1 AS silent_days FROM next)
SELECT id, date AS last_date, name, CAST(silent_days AS BIGINT) AS silent_days, resumed_on
FROM gaps WHERE silent_days >= 2"""

POSTING_SESSIONS = """
WITH posts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY media_id ORDER BY date DESC, fetched_at DESC) AS _r FROM media_fetches)
  WHERE _r = 1),
starts AS (
  SELECT *, CASE WHEN "timestamp" - lag("timestamp") OVER w <= INTERVAL 60 MINUTE THEN 0 ELSE 1 END AS new
  FROM posts WINDOW w AS (PARTITION BY name ORDER BY "timestamp", media_id)),
numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY name ORDER BY "timestamp", media_id ROWS UNBOUNDED PRECEDING) AS session
  FROM starts)
SELECT name, min("timestamp") AS started_at, max("timestamp") AS ended_at, count(*) AS n_posts,
       CAST(sum(like_count + comments_count) AS BIGINT) AS engagement
FROM numbered GROUP BY name, session"""


QUERIES: dict[str, str] = {
    "post_rate_at_upload": POST_RATE_AT_UPLOAD,
    "engagement_half_life": ENGAGEMENT_HALF_LIFE,
    "silent_accounts": SILENT_ACCOUNTS,
    "stored_changes": STORED_CHANGES,
    "same_business": SAME_BUSINESS,
    "posting_sessions": POSTING_SESSIONS,
    "hashtag_performance": HASHTAG_PERFORMANCE,
    "leaderboard_pivot": LEADERBOARD_PIVOT,
    "snapshot_dedup": SNAPSHOT_DEDUP,
    "latest_snapshot": LATEST_SNAPSHOT,
    "daily_rank": DAILY_RANK,
    "engagement_rate": ENGAGEMENT_RATE,
    "count_ratio": COUNT_RATIO,
    "enrich_snapshots": ENRICH_SNAPSHOTS,
    "change_summary": CHANGE_SUMMARY,
    "period_diff": PERIOD_DIFF,
    "period_pct_change": PERIOD_PCT_CHANGE,
    "rank_movement": RANK_MOVEMENT,
    "fill_changes": FILL_CHANGES,
    "multi_period_changes": MULTI_PERIOD_CHANGES,
    "calendar_period_change": CALENDAR_PERIOD_CHANGE,
    "account_card": ACCOUNT_CARD,
    "kpi_labels": KPI_LABELS,
    "leaderboard": LEADERBOARD,
    "account_lookup": ACCOUNT_LOOKUP,
    "account_date_range": ACCOUNT_DATE_RANGE,
    "trend_series": TREND_SERIES,
    "distinct_counts": DISTINCT_COUNTS,
    "date_bounds": DATE_BOUNDS,
    "account_roster": ACCOUNT_ROSTER,
    "followers_pivot": FOLLOWERS_PIVOT,
    "name_id_conflicts": NAME_ID_CONFLICTS,
    "date_labels": DATE_LABELS,
    "week_of_month": WEEK_OF_MONTH,
    "snapshot_validation": SNAPSHOT_VALIDATION,
    "late_row_impact": LATE_ROW_IMPACT,
    "post_engagement": POST_ENGAGEMENT,
    "post_counts": POST_COUNTS,
    "post_feed": POST_FEED,
    "post_page": POST_PAGE,
    "media_display": MEDIA_DISPLAY,
    "posts_in_week": POSTS_IN_WEEK,
    "posts_with_followers": POSTS_WITH_FOLLOWERS,
    "top_posts": TOP_POSTS,
    "weekly_top_posts": WEEKLY_TOP_POSTS,
    "post_engagement_rate": POST_ENGAGEMENT_RATE,
    "posts_of_accounts": POSTS_OF_ACCOUNTS,
    "csv_round_trip": CSV_ROUND_TRIP,
    "latest_posts": LATEST_POSTS,
    "latest_media_merge": LATEST_MEDIA_MERGE,
    "daily_rollup": DAILY_ROLLUP,
    "incremental_refresh": INCREMENTAL_REFRESH,
    "snapshot_stream_dedup": SNAPSHOT_STREAM_DEDUP,
    "fetch_freshness": FETCH_FRESHNESS,
    "peer_accounts": PEER_ACCOUNTS,
    "comparison_set": COMPARISON_SET,
    "account_trend_compare": ACCOUNT_TREND_COMPARE,
    "group_rollup": GROUP_ROLLUP,
    "group_leaderboard": GROUP_LEADERBOARD,
    "weekday_sample": WEEKDAY_SAMPLE,
    "report_date_slice": REPORT_DATE_SLICE,
    "weekly_summary_refresh": WEEKLY_SUMMARY_REFRESH,
    "best_worst_movers": BEST_WORST_MOVERS,
    "weekly_spotlight": WEEKLY_SPOTLIGHT,
    "week_over_week": WEEK_OVER_WEEK,
    "change_direction": CHANGE_DIRECTION,
    "weekly_summary_export": WEEKLY_SUMMARY_EXPORT,
    "weekly_media_export": WEEKLY_MEDIA_EXPORT,
    "missing_report_weeks": MISSING_REPORT_WEEKS,
    "weekly_media_refresh": WEEKLY_MEDIA_REFRESH,
    "weekly_post_activity": WEEKLY_POST_ACTIVITY,
    "follower_tier_rollup": FOLLOWER_TIER_ROLLUP,
    "scan_table": SCAN_TABLE,
    "scan_query": SCAN_QUERY,
    "sink_append": SINK_APPEND,
    "sink_csv": LEADERBOARD,
    "normalize_times": NORMALIZE_TIMES,
    "select_metrics": SELECT_METRICS,
    "select_numeric": SELECT_NUMERIC,
    "localize_columns": LOCALIZE_COLUMNS,
    "project_columns": PROJECT_COLUMNS,
    "drop_null_changes": DROP_NULL_CHANGES,
    "attach_changes": ATTACH_CHANGES,
    "distinct_values": DISTINCT_VALUES,
    "grid_group": GRID_GROUP,
    "grid_pivot": GRID_PIVOT,
    "ordered_comparison": ORDERED_COMPARISON,
    "report_calendar": REPORT_CALENDAR,
    "weekly_summary": WEEKDAY_SAMPLE,
    "weekly_media": WEEKLY_MEDIA_REFRESH,
    "snapshot_gaps": SNAPSHOT_GAPS,
    "status_card_texts": STATUS_CARD_TEXTS,
    "weekly_report_cards": WEEKLY_REPORT_CARDS,
    "report_comparison_charts": REPORT_COMPARISON_CHARTS,
    "post_browser": POST_BROWSER,
    "landing_reconciliation": LANDING_RECONCILIATION,
    "account_rename_repair": ACCOUNT_RENAME_REPAIR,
    "weekly_media_stream": WEEKLY_MEDIA_STREAM,
    "daily_run": DAILY_RUN,
}

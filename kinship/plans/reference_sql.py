"""Reference SQL (DuckDB dialect) stating what the main queries return.

Each constant is a complete query over the landing tables registered as
views under their own names (``adjacency_lines``, ``profile_lines``,
``saved_pair_counts``, ``saved_friend_ages``). They follow the same reading
rules as the Spark jobs but are written independently as joins over edge
rows, so they check the DataFrame plans rather than repeat them.
"""

from __future__ import annotations

# Strict friend-list reading: one row per valid listing occurrence, the users
# with a kept line, and the distinct loop-free edges.
_GRAPH = r"""
adj_trim AS (
  SELECT line_id,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''),
                        '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
  FROM adjacency_lines),
adj_fields AS (SELECT line_id, t, string_split(t, chr(9)) AS f FROM adj_trim),
adj_kept AS (
  SELECT line_id,
         TRY_CAST(regexp_extract(f[1], '^[\x00-\x20]*([0-9]{1,18})[\x00-\x20]*$', 1) AS BIGINT) AS user_id,
         f[2] AS friends_text
  FROM adj_fields
  WHERE len(f) = 2 AND regexp_matches(f[1], '^[\x00-\x20]*[0-9]{1,18}[\x00-\x20]*$')),
adj_tokens AS (SELECT line_id, user_id, unnest(string_split(friends_text, ',')) AS tok FROM adj_kept),
listings AS (
  SELECT user_id,
         TRY_CAST(regexp_extract(tok, '^[\x00-\x20]*([0-9]{1,18})[\x00-\x20]*$', 1) AS BIGINT) AS friend_id
  FROM adj_tokens
  WHERE regexp_matches(tok, '^[\x00-\x20]*[0-9]{1,18}[\x00-\x20]*$')),
graph_users AS (SELECT DISTINCT user_id FROM adj_kept),
edges AS (SELECT DISTINCT user_id, friend_id FROM listings WHERE user_id <> friend_id),
friends AS (
  SELECT e.user_id AS user_a, e.friend_id AS user_b
  FROM edges e JOIN edges r ON r.user_id = e.friend_id AND r.friend_id = e.user_id
  WHERE e.user_id < e.friend_id),
common AS (
  SELECT p.user_a, p.user_b, x.friend_id AS mutual_id
  FROM friends p
  JOIN edges x ON x.user_id = p.user_a
  JOIN edges y ON y.user_id = p.user_b AND y.friend_id = x.friend_id)
"""

# Profile reading: positional fields, lenient dates, one chosen line per id.
_PROFILES = r"""
prof_fields AS (SELECT line_id, string_split(line, ',') AS f FROM profile_lines),
prof_rows AS (
  SELECT line_id,
         TRY_CAST(regexp_extract(f[1], '^[\x00-\x20]*([0-9]{1,18})[\x00-\x20]*$', 1) AS BIGINT) AS user_id,
         f[2] AS name, f[4] AS street, f[5] AS city, f[6] AS state, f[10] AS dob_text, len(f) AS n_fields
  FROM prof_fields
  WHERE regexp_matches(f[1], '^[\x00-\x20]*[0-9]{1,18}[\x00-\x20]*$')),
prof_chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id
      ORDER BY name NULLS FIRST, street NULLS FIRST, city NULLS FIRST,
               state NULLS FIRST, dob_text NULLS FIRST) AS rn
    FROM prof_rows) WHERE rn = 1),
prof_dates AS (
  SELECT *, regexp_replace(dob_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS dt FROM prof_chosen),
profiles AS (
  SELECT user_id, name, street, city, state, dob_text,
         CASE WHEN regexp_matches(dt, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                   AND TRY_CAST(regexp_extract(dt, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 3) AS INT) > 0
              THEN CAST(make_date(TRY_CAST(regexp_extract(dt, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 3) AS INT), 1, 1)
                        + to_months(TRY_CAST(regexp_extract(dt, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 1) AS INT) - 1)
                        AS DATE)
                   + (TRY_CAST(regexp_extract(dt, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 2) AS INT) - 1)
         END AS dob
  FROM prof_dates),
ages AS (
  SELECT user_id,
         CAST(trunc((20230228 - (year(dob) * 10000 + month(dob) * 100 + day(dob))) / 10000.0) AS BIGINT) AS age
  FROM profiles WHERE dob IS NOT NULL)
"""

# Loose friend-list reading of the average-age job: every listing occurrence.
_LOOSE = r"""
loose_tokens AS (
  SELECT string_split_regex(regexp_replace(line, '^' || chr(65279), ''), '[, \t\r\n\x0B\f]') AS t
  FROM adjacency_lines),
loose AS (
  SELECT TRY_CAST(t[1] AS BIGINT) AS user_id, TRY_CAST(tok AS BIGINT) AS friend_id
  FROM (SELECT t, unnest(t[2:]) AS tok FROM loose_tokens WHERE regexp_full_match(t[1], '[0-9]{1,18}'))
  WHERE regexp_full_match(tok, '[0-9]{1,18}')),
means AS (
  SELECT l.user_id, count(*) AS friends_counted,
         CAST(trunc(sum(a.age) / count(*)) AS BIGINT) AS avg_age
  FROM loose l JOIN ages a ON a.user_id = l.friend_id GROUP BY l.user_id)
"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip() for p in parts) + "\n"


MUTUAL_FRIENDS_SQL = _with(_GRAPH) + """
SELECT user_a, user_b, string_agg(CAST(mutual_id AS VARCHAR), ',' ORDER BY mutual_id) AS mutual_friends
FROM common GROUP BY user_a, user_b
"""

TOP_MUTUAL_PAIRS_SQL = _with(_GRAPH) + """
SELECT CAST(row_number() OVER (ORDER BY mutual_count DESC, user_a, user_b) AS INT) AS position,
       user_a, user_b, mutual_count, mutual_friends
FROM (SELECT user_a, user_b, CAST(count(*) AS BIGINT) AS mutual_count,
             string_agg(CAST(mutual_id AS VARCHAR), ',' ORDER BY mutual_id) AS mutual_friends
      FROM common GROUP BY user_a, user_b)
ORDER BY position LIMIT 10
"""

MUTUAL_FRIEND_DETAILS_SQL = _with(_GRAPH, _PROFILES) + """
, degree AS (SELECT user_id, count(*) AS d FROM edges GROUP BY user_id),
listed AS (
  SELECT DISTINCT least(e.user_id, e.friend_id) AS user_a, greatest(e.user_id, e.friend_id) AS user_b
  FROM edges e JOIN degree g ON g.user_id = e.user_id WHERE g.d >= 2),
named AS (
  SELECT c.user_a, c.user_b, c.mutual_id,
         CASE WHEN p.user_id IS NULL THEN 'null'
              ELSE coalesce(p.name, '') || ': ' || coalesce(p.city, '') END AS label
  FROM common c LEFT JOIN profiles p ON p.user_id = c.mutual_id)
SELECT l.user_a, l.user_b,
       '[' || coalesce(string_agg(n.label, ',' ORDER BY n.mutual_id), '') || ']' AS details
FROM listed l LEFT JOIN named n ON n.user_a = l.user_a AND n.user_b = l.user_b
GROUP BY l.user_a, l.user_b
"""

LOWEST_AVG_FRIEND_AGE_SQL = _with(_PROFILES, _LOOSE) + """
, chosen AS (SELECT * FROM means ORDER BY avg_age, user_id LIMIT 15)
SELECT CAST(count(*) OVER () + 1 - row_number() OVER (ORDER BY c.avg_age, c.user_id) AS INT) AS position,
       c.user_id,
       CASE WHEN p.user_id IS NULL THEN ''
            ELSE coalesce(p.street, '') || ', ' || coalesce(p.city, '') || ', ' || coalesce(p.state, '') END
         AS address,
       c.avg_age
FROM chosen c LEFT JOIN profiles p ON p.user_id = c.user_id
"""

AVG_FRIEND_AGE_SQL = _with(_PROFILES, _LOOSE) + """
SELECT user_id, friends_counted, avg_age FROM means
"""

LOAD_FRIEND_GRAPH_SQL = _with(_GRAPH) + """
SELECT u.user_id,
       coalesce(list_sort(list(DISTINCT e.friend_id) FILTER (WHERE e.friend_id IS NOT NULL)), []) AS friends
FROM graph_users u LEFT JOIN edges e ON e.user_id = u.user_id
GROUP BY u.user_id
"""

LOAD_PROFILES_SQL = _with(_PROFILES) + """
SELECT user_id, name, street, city, state, dob_text, dob FROM profiles
"""

TWO_WAY_FRIENDSHIPS_SQL = _with(_GRAPH) + """
SELECT user_a, user_b FROM friends
"""

FRIENDSHIP_SUPPORT_SQL = _with(_GRAPH) + """
SELECT f.user_a, f.user_b, CAST(count(c.mutual_id) AS BIGINT) AS mutual_count
FROM friends f LEFT JOIN common c ON c.user_a = f.user_a AND c.user_b = f.user_b
GROUP BY f.user_a, f.user_b
"""

TRIANGLE_COUNT_SQL = _with(_GRAPH) + """
SELECT CAST(count(*) AS BIGINT) AS triangles
FROM friends x JOIN friends y ON y.user_a = x.user_b
JOIN friends z ON z.user_a = x.user_a AND z.user_b = y.user_b
"""

USER_DEGREES_SQL = _with(_GRAPH) + """
, ids AS (SELECT user_id FROM graph_users UNION SELECT friend_id FROM edges),
two_way AS (SELECT user_a AS user_id FROM friends UNION ALL SELECT user_b FROM friends)
SELECT i.user_id,
       CAST(coalesce(o.n, 0) AS BIGINT) AS listed,
       CAST(coalesce(b.n, 0) AS BIGINT) AS listed_by,
       CAST(coalesce(t.n, 0) AS BIGINT) AS two_way,
       CAST(coalesce(o.n, 0) - coalesce(t.n, 0) AS BIGINT) AS one_way_out
FROM ids i
LEFT JOIN (SELECT user_id, count(*) AS n FROM edges GROUP BY 1) o ON o.user_id = i.user_id
LEFT JOIN (SELECT friend_id AS user_id, count(*) AS n FROM edges GROUP BY 1) b ON b.user_id = i.user_id
LEFT JOIN (SELECT user_id, count(*) AS n FROM two_way GROUP BY 1) t ON t.user_id = i.user_id
"""

REJECTED_ADJACENCY_LINES_SQL = _with(_GRAPH) + """
, flagged AS (
  SELECT a.line_id, a.source_file,
         CASE WHEN f.t = '' THEN 'blank'
              WHEN len(f.f) <> 2 THEN 'field_count'
              WHEN NOT regexp_matches(f.f[1], '^[\\x00-\\x20]*[0-9]{1,18}[\\x00-\\x20]*$') THEN 'bad_user'
              WHEN len(list_filter(string_split(f.f[2], ','),
                     lambda x: regexp_replace(x, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') <> ''
                          AND NOT regexp_matches(x, '^[\\x00-\\x20]*[0-9]{1,18}[\\x00-\\x20]*$'))) > 0
                   THEN 'bad_token'
         END AS reason
  FROM adjacency_lines a JOIN adj_fields f ON f.line_id = a.line_id)
SELECT line_id, source_file, reason FROM flagged WHERE reason IS NOT NULL
"""

REJECTED_PROFILE_LINES_SQL = r"""
WITH p AS (SELECT line_id, source_file, string_split(line, ',') AS f FROM profile_lines),
d AS (SELECT *, regexp_replace(f[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS dt FROM p)
SELECT line_id, source_file,
       CASE WHEN NOT regexp_matches(f[1], '^[\x00-\x20]*[0-9]{1,18}[\x00-\x20]*$') THEN 'bad_id'
            WHEN len(f) < 10 THEN 'short'
            WHEN NOT regexp_matches(dt, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 OR TRY_CAST(regexp_extract(dt, '^[0-9]{1,2}/[0-9]{1,2}/([0-9]{4})', 1) AS INT) = 0
                 THEN 'bad_birth_date'
       END AS reason
FROM d
WHERE reason IS NOT NULL
"""

TOP_PAIRS_RESUME_SQL = r"""
WITH committed AS (
  SELECT line_id, string_split_regex(trim(regexp_replace(line, '^\s+|\s+$', '', 'g')), '\s+') AS f
  FROM saved_pair_counts WHERE NOT regexp_matches(source_file, '(^|/)[_.]')),
parsed AS (
  SELECT TRY_CAST(regexp_extract(f[1], '^([0-9]{1,18}),([0-9]{1,18})$', 1) AS BIGINT) AS user_a,
         TRY_CAST(regexp_extract(f[1], '^([0-9]{1,18}),([0-9]{1,18})$', 2) AS BIGINT) AS user_b,
         TRY_CAST(f[2] AS BIGINT) AS mutual_count, coalesce(f[3], '') AS mutual_friends
  FROM committed
  WHERE len(f) BETWEEN 2 AND 3 AND regexp_full_match(f[1], '[0-9]{1,18},[0-9]{1,18}')
        AND regexp_full_match(f[2], '[0-9]{1,18}')),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_a, user_b
                                              ORDER BY mutual_count DESC, mutual_friends) AS rn
                 FROM parsed) WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY mutual_count DESC, user_a, user_b) AS INT) AS position,
       user_a, user_b, mutual_count, mutual_friends
FROM best ORDER BY position LIMIT 10
"""

LOWEST_AVG_AGE_RESUME_SQL = _with(_PROFILES) + r"""
, committed AS (
  SELECT string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS f
  FROM saved_friend_ages WHERE NOT regexp_matches(source_file, '(^|/)[_.]')),
saved AS (
  SELECT TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS age FROM committed
  WHERE regexp_full_match(f[1], '[0-9]{1,18}') AND regexp_full_match(f[2], '[0-9]{1,3}')),
m AS (SELECT user_id, CAST(trunc(sum(age) / count(*)) AS BIGINT) AS avg_age FROM saved GROUP BY user_id),
chosen AS (SELECT * FROM m ORDER BY avg_age, user_id LIMIT 15)
SELECT CAST(count(*) OVER () + 1 - row_number() OVER (ORDER BY c.avg_age, c.user_id) AS INT) AS position,
       c.user_id,
       CASE WHEN p.user_id IS NULL THEN ''
            ELSE coalesce(p.street, '') || ', ' || coalesce(p.city, '') || ', ' || coalesce(p.state, '') END
         AS address,
       c.avg_age
FROM chosen c LEFT JOIN profiles p ON p.user_id = c.user_id
"""

AUDIT_GRAPH_SQL = _with(_GRAPH) + """
, counted AS (SELECT user_id, friend_id, count(*) AS n FROM listings GROUP BY 1, 2)
SELECT 'one_way' AS issue, c.user_id, c.friend_id FROM counted c
WHERE c.user_id <> c.friend_id
  AND NOT EXISTS (SELECT 1 FROM counted r WHERE r.user_id = c.friend_id AND r.friend_id = c.user_id)
UNION ALL SELECT 'repeated', user_id, friend_id FROM counted WHERE n >= 2
UNION ALL SELECT 'self_loop', user_id, friend_id FROM counted WHERE user_id = friend_id
"""

PENDING_REQUESTS_SQL = _with(_GRAPH) + """
SELECT e.friend_id AS user_id, list(e.user_id ORDER BY e.user_id) AS requested_by, count(*) AS requests
FROM edges e LEFT JOIN edges r ON r.user_id = e.friend_id AND r.friend_id = e.user_id
WHERE r.user_id IS NULL GROUP BY e.friend_id
"""

FRIENDSHIP_GROWTH_SQL = f"""
WITH now AS ({TWO_WAY_FRIENDSHIPS_SQL}),
earlier AS ({TWO_WAY_FRIENDSHIPS_SQL.replace("adjacency_lines", "prior_adjacency_lines")}),
changes AS (
  SELECT user_a, user_b, n.user_a IS NOT NULL AND e.user_a IS NULL AS won, n.user_a IS NULL AS gone
  FROM (SELECT * FROM now UNION SELECT * FROM earlier) p
  LEFT JOIN now n USING (user_a, user_b) LEFT JOIN earlier e USING (user_a, user_b)),
ends AS (SELECT user_a AS user_id, won, gone FROM changes UNION ALL SELECT user_b, won, gone FROM changes)
SELECT user_id, count(*) FILTER (WHERE won) AS gained, count(*) FILTER (WHERE gone) AS lost
FROM ends GROUP BY user_id
"""

MUTUAL_FRIENDS_CHANGES_SQL = f"""
WITH now AS (SELECT user_a, user_b, string_split(mutual_friends, ',') AS ids FROM ({MUTUAL_FRIENDS_SQL})),
earlier AS (SELECT user_a, user_b, string_split(mutual_friends, ',') AS ids
            FROM ({MUTUAL_FRIENDS_SQL.replace("adjacency_lines", "prior_adjacency_lines")})),
both_runs AS (
  SELECT user_a, user_b, coalesce(n.ids, []) AS n, coalesce(e.ids, []) AS e
  FROM now n FULL JOIN earlier e USING (user_a, user_b))
SELECT user_a, user_b, array_to_string(list_filter(n, lambda x: NOT list_contains(e, x)), ',') AS gained,
       array_to_string(list_filter(e, lambda x: NOT list_contains(n, x)), ',') AS lost
FROM both_runs WHERE n <> e
"""

NEW_FRIENDSHIP_FEED_SQL = f"""
WITH both_exports AS (
  SELECT row_number() OVER () AS line_id, line, ingested_at
  FROM (SELECT line, ingested_at FROM adjacency_lines UNION ALL SELECT line, ingested_at FROM prior_adjacency_lines)),
{_GRAPH.replace("FROM adjacency_lines", "FROM both_exports")},
seen AS (
  SELECT user_id, TRY_CAST(trim(tok, ' ' || chr(13) || chr(9)) AS BIGINT) AS friend_id, min(ingested_at) AS at
  FROM adj_tokens JOIN both_exports USING (line_id) WHERE regexp_matches(tok, '^[ \r\t]*[0-9]{{1,18}}[ \r\t]*$') GROUP BY ALL)
SELECT user_a, user_b, greatest(a.at, b.at) AS confirmed_at
FROM friends JOIN seen a ON a.user_id = user_a AND a.friend_id = user_b JOIN seen b ON b.user_id = user_b AND b.friend_id = user_a
"""

# Two-way friends in both directions, for per-user measures.
_TWO_WAY = """
tw AS (SELECT user_a AS user_id, user_b AS friend_id FROM friends
       UNION ALL SELECT user_b, user_a FROM friends)
"""

# Normalised cities: outer white space removed, lower case, empty as NULL.
_CITIES = r"""
cities AS (
  SELECT user_id, city_n AS city FROM (
    SELECT user_id, lower(regexp_replace(city, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) AS city_n
    FROM profiles) WHERE city_n <> '')
"""

FRIEND_LISTINGS_SQL = _with(_GRAPH) + """
SELECT user_id, friend_id FROM listings
"""

CANONICAL_PAIRS_SQL = _with(_GRAPH) + """
SELECT DISTINCT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b
FROM listings WHERE user_id <> friend_id
"""

INVERT_EDGES_SQL = _with(_PROFILES, _LOOSE) + """
SELECT friend_id, list_sort(list(DISTINCT user_id)) AS listed_by, count(*) AS listings
FROM loose GROUP BY friend_id
"""

SHARED_CANDIDATES_SQL = _with(_GRAPH) + """
SELECT user_a, user_b, mutual_id FROM common
"""

PROFILE_LABELS_SQL = _with(_PROFILES) + """
SELECT user_id, coalesce(name, '') || ': ' || coalesce(city, '') AS label FROM profiles
"""

PROFILE_ADDRESSES_SQL = _with(_PROFILES) + """
SELECT user_id, coalesce(street, '') || ', ' || coalesce(city, '') || ', ' || coalesce(state, '') AS address
FROM profiles
"""

USER_AGES_SQL = _with(_PROFILES) + """
SELECT user_id, age FROM ages
"""

FRIEND_AGES_SQL = _with(_PROFILES, _LOOSE) + """
SELECT l.user_id, l.friend_id, a.age FROM loose l JOIN ages a ON a.user_id = l.friend_id
"""

# A birthday is a day on which the age is higher than on the day before.
FRIEND_BIRTHDAYS_SQL = _with(_GRAPH, _TWO_WAY, _PROFILES) + """
, days AS (SELECT CAST(unnest(generate_series(DATE '2023-02-28', DATE '2023-03-06', INTERVAL 1 DAY)) AS DATE) AS day),
dated AS (
  SELECT user_id, coalesce(name, '') || ': ' || coalesce(city, '') AS label, day,
         CAST(strftime(day, '%Y%m%d') AS BIGINT) - CAST(strftime(dob, '%Y%m%d') AS BIGINT) AS now,
         CAST(strftime(day - 1, '%Y%m%d') AS BIGINT) - CAST(strftime(dob, '%Y%m%d') AS BIGINT) AS before
  FROM profiles, days WHERE dob < DATE '2023-02-28')
SELECT tw.user_id, tw.friend_id, day AS birthday, now // 10000 AS turns, label
FROM tw JOIN dated ON dated.user_id = tw.friend_id WHERE now // 10000 > before // 10000
"""

DEGREE_DISTRIBUTION_SQL = (
    "SELECT two_way AS degree, CAST(count(*) AS BIGINT) AS users FROM (\n"
    + USER_DEGREES_SQL
    + ") d GROUP BY two_way\n"
)

TRIANGLES_PER_USER_SQL = _with(_GRAPH, _TWO_WAY) + """
, tri AS (
  SELECT x.user_a AS a, x.user_b AS b, y.user_b AS c
  FROM friends x JOIN friends y ON y.user_a = x.user_b
  JOIN friends z ON z.user_a = x.user_a AND z.user_b = y.user_b),
per AS (SELECT a AS user_id FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri)
SELECT u.user_id, CAST(count(p.user_id) AS BIGINT) AS triangles
FROM (SELECT DISTINCT user_id FROM tw) u LEFT JOIN per p ON p.user_id = u.user_id
GROUP BY u.user_id
"""

MUTUAL_COUNT_HISTOGRAM_SQL = _with(_GRAPH) + """
, support AS (
  SELECT f.user_a, f.user_b, count(c.mutual_id) AS n
  FROM friends f LEFT JOIN common c ON c.user_a = f.user_a AND c.user_b = f.user_b
  GROUP BY f.user_a, f.user_b)
SELECT CAST(n AS BIGINT) AS mutual_count, CAST(count(*) AS BIGINT) AS friendships FROM support GROUP BY n
"""

SAME_CITY_FRIEND_SHARE_SQL = _with(_GRAPH, _PROFILES, _TWO_WAY, _CITIES) + """
SELECT t.user_id, CAST(count(*) AS BIGINT) AS friends_with_city,
       CAST(count(*) FILTER (WHERE m.city = o.city) AS BIGINT) AS same_city,
       count(*) FILTER (WHERE m.city = o.city) / count(*) AS share
FROM tw t JOIN cities m ON m.user_id = t.user_id JOIN cities o ON o.user_id = t.friend_id
GROUP BY t.user_id
"""

FRIENDSHIPS_BETWEEN_CITIES_SQL = _with(_GRAPH, _PROFILES, _CITIES) + """
SELECT least(ca.city, cb.city) AS city_a, greatest(ca.city, cb.city) AS city_b,
       CAST(count(*) AS BIGINT) AS friendships
FROM friends f JOIN cities ca ON ca.user_id = f.user_a JOIN cities cb ON cb.user_id = f.user_b
GROUP BY 1, 2
"""

FRIEND_AGE_GAPS_SQL = _with(_GRAPH, _PROFILES) + """
SELECT CAST(abs(aa.age - ab.age) AS BIGINT) AS gap, CAST(count(*) AS BIGINT) AS friendships
FROM friends f JOIN ages aa ON aa.user_id = f.user_a JOIN ages ab ON ab.user_id = f.user_b
GROUP BY 1
"""

AVG_FRIEND_AGE_BY_STATE_SQL = _with(_PROFILES, _LOOSE) + """
SELECT p.state, CAST(count(*) AS BIGINT) AS users, avg(m.avg_age) AS mean_avg_age
FROM means m LEFT JOIN profiles p ON p.user_id = m.user_id GROUP BY p.state
"""

CLEAN_BIRTH_DATES_SQL = r"""
WITH f AS (SELECT line_id, string_split(line, ',') AS f FROM profile_lines),
r AS (
  SELECT line_id,
         TRY_CAST(regexp_extract(f[1], '^[\x00-\x20]*([0-9]{1,18})[\x00-\x20]*$', 1) AS BIGINT) AS user_id,
         f[10] AS dob_text,
         regexp_replace(f[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS dt
  FROM f WHERE regexp_matches(f[1], '^[\x00-\x20]*[0-9]{1,18}[\x00-\x20]*$'))
SELECT line_id, user_id, dob_text,
       CASE WHEN regexp_matches(dt, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 AND TRY_CAST(regexp_extract(dt, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 3) AS INT) > 0
            THEN CAST(make_date(TRY_CAST(regexp_extract(dt, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 3) AS INT), 1, 1)
                      + to_months(TRY_CAST(regexp_extract(dt, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 1) AS INT) - 1)
                      AS DATE)
                 + (TRY_CAST(regexp_extract(dt, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 2) AS INT) - 1)
       END AS dob
FROM r
"""

SAVED_AVG_FRIEND_AGE_SQL = r"""
WITH c AS (
  SELECT string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS f
  FROM saved_friend_ages WHERE NOT regexp_matches(source_file, '(^|/)[_.]')),
s AS (SELECT TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS age FROM c
      WHERE regexp_full_match(f[1], '[0-9]{1,18}') AND regexp_full_match(f[2], '[0-9]{1,3}'))
SELECT user_id, count(*) AS friends_counted, CAST(trunc(sum(age) / count(*)) AS BIGINT) AS avg_age
FROM s GROUP BY user_id
"""

LOAD_FRIEND_GRAPH_LOOSE_SQL = _with(_PROFILES, _LOOSE) + """
SELECT user_id, friend_id FROM loose
"""

LOCAL_CLUSTERING_SQL = (
    "WITH deg AS (SELECT * FROM (\n"
    + USER_DEGREES_SQL
    + ") d WHERE two_way >= 2), tri AS (\n"
    + TRIANGLES_PER_USER_SQL
    + """)
SELECT deg.user_id, coalesce(tri.triangles, 0) / (deg.two_way * (deg.two_way - 1) / 2.0) AS coefficient
FROM deg LEFT JOIN tri ON tri.user_id = deg.user_id
"""
)

MOST_LISTED_USERS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY listed_by DESC, user_id) AS INT) AS position, "
    "user_id, listed_by, two_way FROM (\n"
    + USER_DEGREES_SQL
    + ") d ORDER BY position LIMIT 20\n"
)

AVG_FRIEND_AGE_WITH_ADDRESS_SQL = _with(_PROFILES, _LOOSE) + """
SELECT m.user_id,
       CASE WHEN p.user_id IS NULL THEN ''
            ELSE coalesce(p.street, '') || ', ' || coalesce(p.city, '') || ', ' || coalesce(p.state, '') END
         AS address,
       m.avg_age
FROM means m LEFT JOIN profiles p ON p.user_id = m.user_id
"""

HIGHEST_AVG_FRIEND_AGE_SQL = _with(_PROFILES, _LOOSE) + """
, chosen AS (SELECT * FROM means ORDER BY avg_age DESC, user_id LIMIT 15)
SELECT CAST(row_number() OVER (ORDER BY c.avg_age DESC, c.user_id) AS INT) AS position,
       c.user_id,
       CASE WHEN p.user_id IS NULL THEN ''
            ELSE coalesce(p.street, '') || ', ' || coalesce(p.city, '') || ', ' || coalesce(p.state, '') END
         AS address,
       c.avg_age
FROM chosen c LEFT JOIN profiles p ON p.user_id = c.user_id
"""

TAGGED_USER_RECORDS_SQL = _with(_PROFILES, _LOOSE) + """
SELECT friend_id AS key, 'friends' AS tag, user_id AS value FROM loose
UNION ALL SELECT user_id, 'age', age FROM ages
"""

MUTUAL_FRIEND_LABELS_SQL = _with(_GRAPH, _PROFILES) + """
SELECT c.user_a, c.user_b, c.mutual_id,
       CASE WHEN p.user_id IS NULL THEN 'null'
            ELSE coalesce(p.name, '') || ': ' || coalesce(p.city, '') END AS label
FROM common c LEFT JOIN profiles p ON p.user_id = c.mutual_id
"""

MUTUAL_FRIENDS_OF_USER_SQL = _with(_GRAPH, _PROFILES) + """
SELECT CASE WHEN c.user_a = 1 THEN c.user_b ELSE c.user_a END AS friend_id, c.mutual_id,
       CASE WHEN p.user_id IS NULL THEN 'null'
            ELSE coalesce(p.name, '') || ': ' || coalesce(p.city, '') END AS label
FROM common c LEFT JOIN profiles p ON p.user_id = c.mutual_id
WHERE c.user_a = 1 OR c.user_b = 1
"""

PAIR_FRIEND_LISTS_SQL = _with(_GRAPH) + """
, lists AS (SELECT user_id, list_sort(list(friend_id)) AS friends FROM edges GROUP BY user_id)
SELECT f.user_a, f.user_b, a.friends AS friends_a, b.friends AS friends_b
FROM friends f JOIN lists a ON a.user_id = f.user_a JOIN lists b ON b.user_id = f.user_b
"""

SORT_BY_PAIR_KEY_SQL = _with(_GRAPH) + """
, rows AS (
  SELECT CAST(user_a AS VARCHAR) || ',' || CAST(user_b AS VARCHAR) AS key_text,
         string_agg(CAST(mutual_id AS VARCHAR), ',' ORDER BY mutual_id) AS m
  FROM common GROUP BY user_a, user_b)
SELECT CAST(row_number() OVER (ORDER BY key_text COLLATE C) AS INT) AS position,
       key_text, key_text || chr(9) || m AS line
FROM rows
"""

READ_SAVED_FRIEND_AGES_SQL = r"""
WITH c AS (
  SELECT line_id, string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS f
  FROM saved_friend_ages WHERE NOT regexp_matches(source_file, '(^|/)[_.]'))
SELECT line_id, TRY_CAST(f[1] AS BIGINT) AS user_id,
       CASE WHEN regexp_full_match(f[2], '[0-9]{1,3}') THEN TRY_CAST(f[2] AS BIGINT) END AS age
FROM c WHERE regexp_full_match(f[1], '[0-9]{1,18}')
"""

READ_SAVED_PAIR_COUNTS_SQL = r"""
WITH c AS (
  SELECT line_id, string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS f
  FROM saved_pair_counts WHERE NOT regexp_matches(source_file, '(^|/)[_.]'))
SELECT line_id,
       TRY_CAST(regexp_extract(f[1], '^([0-9]{1,18}),([0-9]{1,18})$', 1) AS BIGINT) AS user_a,
       TRY_CAST(regexp_extract(f[1], '^([0-9]{1,18}),([0-9]{1,18})$', 2) AS BIGINT) AS user_b,
       TRY_CAST(f[2] AS BIGINT) AS mutual_count,
       list_transform(list_filter(string_split(coalesce(f[3], ''), ','),
                                  lambda x: regexp_full_match(x, '[0-9]{1,18}')),
                      lambda x: TRY_CAST(x AS BIGINT)) AS mutual
FROM c
WHERE len(f) BETWEEN 2 AND 3 AND regexp_full_match(f[1], '[0-9]{1,18},[0-9]{1,18}')
      AND regexp_full_match(f[2], '[0-9]{1,18}')
"""

AUDIT_PROFILES_SQL = _with(_GRAPH, _PROFILES) + """
, ids AS (SELECT user_id FROM graph_users UNION SELECT friend_id FROM edges),
per_id AS (SELECT user_id, count(*) AS n FROM prof_rows GROUP BY user_id)
SELECT 'no_profile' AS issue, i.user_id FROM ids i
WHERE NOT EXISTS (SELECT 1 FROM per_id p WHERE p.user_id = i.user_id)
UNION ALL SELECT 'duplicate_id', user_id FROM per_id WHERE n >= 2
UNION ALL SELECT 'bad_birth_date', user_id FROM profiles WHERE dob IS NULL
"""

AVG_AGE_CHANGE_SQL = (
    "WITH saved_m AS (\n"
    + SAVED_AVG_FRIEND_AGE_SQL
    + "), current_m AS (\n"
    + AVG_FRIEND_AGE_SQL
    + """)
SELECT s.user_id, s.avg_age AS saved_avg, c.avg_age AS current_avg, c.avg_age - s.avg_age AS change
FROM saved_m s JOIN current_m c ON c.user_id = s.user_id
"""
)

FRIEND_RECOMMENDATIONS_SQL = _with(_GRAPH, _TWO_WAY) + """
, fof AS (
  SELECT DISTINCT a.user_id AS u, b.friend_id AS c
  FROM tw a JOIN tw b ON b.user_id = a.friend_id WHERE b.friend_id <> a.user_id),
cand AS (
  SELECT f.u, f.c FROM fof f JOIN graph_users g ON g.user_id = f.u
  WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.user_id = f.u AND e.friend_id = f.c)),
cnt AS (
  SELECT k.u, k.c, count(*) AS n
  FROM cand k JOIN tw x ON x.user_id = k.u JOIN tw y ON y.user_id = k.c AND y.friend_id = x.friend_id
  GROUP BY k.u, k.c),
ranked AS (SELECT u, c, n, row_number() OVER (PARTITION BY u ORDER BY n DESC, c) AS r FROM cnt)
SELECT u AS user_id, CAST(r AS INT) AS rank, c AS candidate_id, CAST(n AS BIGINT) AS common_count
FROM ranked WHERE r <= 10
"""

FILE_ARRIVAL_SUMMARY_SQL = (
    "WITH rej_adj AS (\n"
    + REJECTED_ADJACENCY_LINES_SQL
    + "), rej_prof AS (\n"
    + REJECTED_PROFILE_LINES_SQL
    + """)
SELECT 'adjacency' AS source, a.source_file,
       CAST(min(a.ingested_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS ingested_at,
       count(*) AS lines, count(*) FILTER (WHERE r.line_id IS NULL) AS usable
FROM adjacency_lines a LEFT JOIN rej_adj r ON r.line_id = a.line_id GROUP BY a.source_file
UNION ALL
SELECT 'profiles', p.source_file, CAST(min(p.ingested_at) AT TIME ZONE 'UTC' AS TIMESTAMP),
       count(*), count(*) FILTER (WHERE r.line_id IS NULL)
FROM profile_lines p LEFT JOIN rej_prof r ON r.line_id = p.line_id GROUP BY p.source_file
"""
)

INGEST_HOURLY_COUNTS_SQL = (
    "WITH rej_adj AS (\n"
    + REJECTED_ADJACENCY_LINES_SQL
    + "), rej_prof AS (\n"
    + REJECTED_PROFILE_LINES_SQL
    + """), flagged AS (
  SELECT 'adjacency' AS source, a.ingested_at, r.line_id IS NULL AS usable
  FROM adjacency_lines a LEFT JOIN rej_adj r ON r.line_id = a.line_id
  UNION ALL
  SELECT 'profiles', p.ingested_at, r.line_id IS NULL
  FROM profile_lines p LEFT JOIN rej_prof r ON r.line_id = p.line_id)
SELECT source,
       CAST(to_timestamp(floor(epoch(ingested_at) / 3600) * 3600) AT TIME ZONE 'UTC' AS TIMESTAMP) AS window_start,
       count(*) AS lines, count(*) FILTER (WHERE usable) AS usable
FROM flagged GROUP BY 1, 2
"""
)

AUDIT_SAVED_RESULTS_SQL = r"""
WITH p AS (
  SELECT line_id, NOT regexp_matches(source_file, '(^|/)[_.]') AS committed,
         string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS f
  FROM saved_pair_counts),
pp AS (
  SELECT *, committed AND len(f) BETWEEN 2 AND 3 AND regexp_full_match(f[1], '[0-9]{1,18},[0-9]{1,18}')
            AND regexp_full_match(f[2], '[0-9]{1,18}') AS ok
  FROM p),
parsed AS (
  SELECT line_id, f[1] AS pair_key, TRY_CAST(f[2] AS BIGINT) AS n,
         len(list_filter(string_split(coalesce(f[3], ''), ','), lambda x: regexp_full_match(x, '[0-9]{1,18}'))) AS ids,
         min(line_id) OVER (PARTITION BY regexp_extract(f[1], '^([0-9]+)', 1)::BIGINT,
                                         regexp_extract(f[1], ',([0-9]+)$', 1)::BIGINT) AS first_line
  FROM pp WHERE ok),
pair_issues AS (
  SELECT line_id, CASE WHEN NOT committed THEN 'uncommitted' ELSE 'unparsable' END AS issue FROM pp WHERE NOT ok
  UNION ALL
  SELECT line_id, CASE WHEN n <> ids THEN 'count_mismatch' WHEN line_id > first_line THEN 'repeated_pair' END
  FROM parsed),
a AS (
  SELECT line_id, NOT regexp_matches(source_file, '(^|/)[_.]') AS committed,
         string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS f
  FROM saved_friend_ages),
age_issues AS (
  SELECT line_id,
         CASE WHEN NOT committed THEN 'uncommitted'
              WHEN NOT coalesce(regexp_full_match(f[1], '[0-9]{1,18}'), false) THEN 'unparsable'
              WHEN NOT coalesce(regexp_full_match(f[2], '[0-9]{1,3}'), false) THEN 'no_age' END AS issue
  FROM a)
SELECT 'saved_pair_counts' AS "table", line_id, issue FROM pair_issues WHERE issue IS NOT NULL
UNION ALL
SELECT 'saved_friend_ages', line_id, issue FROM age_issues WHERE issue IS NOT NULL
"""

# Query name -> reference SQL, for the queries whose result SQL can state.
LEGACY_EXPORT_SQL = _with(_GRAPH, _PROFILES) + r"""
, born AS (SELECT * FROM profiles WHERE dob IS NOT NULL),
pairs AS (SELECT f.* FROM friends f JOIN born a ON a.user_id = f.user_a JOIN born b ON b.user_id = f.user_b),
ends AS (SELECT user_a AS user_id, user_b AS friend_id FROM pairs UNION ALL SELECT user_b, user_a FROM pairs),
numbers AS (SELECT user_id, row_number() OVER (ORDER BY user_id) AS n FROM (SELECT DISTINCT user_id FROM ends))
SELECT 'friends' AS file, e.user_id, u.n || chr(9) || string_agg(CAST(f.n AS VARCHAR), ',' ORDER BY f.n) AS line
FROM ends e JOIN numbers u ON u.user_id = e.user_id JOIN numbers f ON f.user_id = e.friend_id
GROUP BY e.user_id, u.n
UNION ALL
SELECT 'profiles', user_id,
       n || ',' || regexp_replace(coalesce(name, '') || ',,' || coalesce(street, '') || ',' || coalesce(city, '')
                                  || ',' || coalesce(state, ''), '[:\r]', ' ', 'g') || ',,,,' || strftime(dob, '%m/%d/%Y')
FROM numbers JOIN born USING (user_id)
"""

_ALL_IDS = r"""
SELECT DISTINCT CAST(regexp_extract(tok, '[0-9]+') AS BIGINT) AS id
FROM (SELECT unnest(string_split_regex(regexp_replace(line, '^' || chr(65279), ''), '[\t,]')) AS tok FROM adjacency_lines)
WHERE regexp_full_match(tok, '[\x00-\x20]*[0-9]{1,18}[\x00-\x20]*')
"""

ERASE_CLOSED_ACCOUNTS_SQL = _with(_PROFILES) + f"""
, closed AS ({_ALL_IDS.replace("adjacency_lines", "prior_adjacency_lines")}
             EXCEPT ({_ALL_IDS} UNION SELECT user_id FROM profiles)),""" + r"""
heads AS (SELECT *, regexp_extract(line, '^' || chr(65279) || '?[\x00-\x20]*') AS head FROM prior_adjacency_lines),
cores AS (SELECT *, regexp_replace(substr(line, length(head) + 1), '[\x00-\x20]+$', '') AS core FROM heads),
fields AS (SELECT line_id, unnest(string_split(core, chr(9))) AS field, generate_subscripts(string_split(core, chr(9)), 1) AS i FROM cores),
pieces AS (SELECT line_id, i, unnest(string_split(field, ',')) AS tok, generate_subscripts(string_split(field, ','), 1) AS j FROM fields),
marked AS (
  SELECT line_id, i, j, tok, c.id IS NOT NULL AS gone
  FROM pieces LEFT JOIN closed c
  ON c.id = CASE WHEN regexp_full_match(tok, '[\x00-\x20]*[0-9]{1,18}[\x00-\x20]*') THEN CAST(regexp_extract(tok, '[0-9]+') AS BIGINT) END),
kept AS (SELECT line_id, i, coalesce(string_agg(tok, ',' ORDER BY j) FILTER (WHERE NOT gone), '') AS field,
                bool_or(gone AND i = 1 AND j = 1) AS closed_user FROM marked GROUP BY line_id, i),
lines AS (SELECT line_id, string_agg(field, chr(9) ORDER BY i) AS core, bool_or(closed_user) AS closed_user FROM kept GROUP BY line_id)
SELECT c.line_id, c.source_file, c.head || l.core || substr(c.line, length(c.head) + length(c.core) + 1) AS line
FROM cores c LEFT JOIN lines l USING (line_id) WHERE NOT coalesce(l.closed_user, false)
"""

REFERENCE_SQL = {
    "mutual_friends": MUTUAL_FRIENDS_SQL,
    "top_mutual_pairs": TOP_MUTUAL_PAIRS_SQL,
    "mutual_friend_details": MUTUAL_FRIEND_DETAILS_SQL,
    "lowest_avg_friend_age": LOWEST_AVG_FRIEND_AGE_SQL,
    "avg_friend_age": AVG_FRIEND_AGE_SQL,
    "load_friend_graph": LOAD_FRIEND_GRAPH_SQL,
    "load_profiles": LOAD_PROFILES_SQL,
    "two_way_friendships": TWO_WAY_FRIENDSHIPS_SQL,
    "friendship_support": FRIENDSHIP_SUPPORT_SQL,
    "triangle_count": TRIANGLE_COUNT_SQL,
    "user_degrees": USER_DEGREES_SQL,
    "rejected_adjacency_lines": REJECTED_ADJACENCY_LINES_SQL,
    "rejected_profile_lines": REJECTED_PROFILE_LINES_SQL,
    "top_pairs_resume": TOP_PAIRS_RESUME_SQL,
    "lowest_avg_age_resume": LOWEST_AVG_AGE_RESUME_SQL,
    "audit_graph": AUDIT_GRAPH_SQL,
    "pending_requests": PENDING_REQUESTS_SQL,
    "friendship_growth": FRIENDSHIP_GROWTH_SQL,
    "mutual_friends_changes": MUTUAL_FRIENDS_CHANGES_SQL,
    "friend_birthdays": FRIEND_BIRTHDAYS_SQL,
    "friend_listings": FRIEND_LISTINGS_SQL,
    "canonical_pairs": CANONICAL_PAIRS_SQL,
    "invert_edges": INVERT_EDGES_SQL,
    "shared_candidates": SHARED_CANDIDATES_SQL,
    "profile_labels": PROFILE_LABELS_SQL,
    "profile_addresses": PROFILE_ADDRESSES_SQL,
    "user_ages": USER_AGES_SQL,
    "friend_ages": FRIEND_AGES_SQL,
    "degree_distribution": DEGREE_DISTRIBUTION_SQL,
    "triangles_per_user": TRIANGLES_PER_USER_SQL,
    "mutual_count_histogram": MUTUAL_COUNT_HISTOGRAM_SQL,
    "same_city_friend_share": SAME_CITY_FRIEND_SHARE_SQL,
    "friendships_between_cities": FRIENDSHIPS_BETWEEN_CITIES_SQL,
    "friend_age_gaps": FRIEND_AGE_GAPS_SQL,
    "avg_friend_age_by_state": AVG_FRIEND_AGE_BY_STATE_SQL,
    "clean_birth_dates": CLEAN_BIRTH_DATES_SQL,
    "saved_avg_friend_age": SAVED_AVG_FRIEND_AGE_SQL,
    "load_friend_graph_loose": LOAD_FRIEND_GRAPH_LOOSE_SQL,
    "local_clustering": LOCAL_CLUSTERING_SQL,
    "most_listed_users": MOST_LISTED_USERS_SQL,
    "avg_friend_age_with_address": AVG_FRIEND_AGE_WITH_ADDRESS_SQL,
    "highest_avg_friend_age": HIGHEST_AVG_FRIEND_AGE_SQL,
    "tagged_user_records": TAGGED_USER_RECORDS_SQL,
    "mutual_friend_labels": MUTUAL_FRIEND_LABELS_SQL,
    "mutual_friends_of_user": MUTUAL_FRIENDS_OF_USER_SQL,
    "pair_friend_lists": PAIR_FRIEND_LISTS_SQL,
    "sort_by_pair_key": SORT_BY_PAIR_KEY_SQL,
    "read_saved_friend_ages": READ_SAVED_FRIEND_AGES_SQL,
    "read_saved_pair_counts": READ_SAVED_PAIR_COUNTS_SQL,
    "audit_profiles": AUDIT_PROFILES_SQL,
    "avg_age_change": AVG_AGE_CHANGE_SQL,
    "friend_recommendations": FRIEND_RECOMMENDATIONS_SQL,
    "file_arrival_summary": FILE_ARRIVAL_SUMMARY_SQL,
    "audit_saved_results": AUDIT_SAVED_RESULTS_SQL,
    "legacy_export": LEGACY_EXPORT_SQL,
    "erase_closed_accounts": ERASE_CLOSED_ACCOUNTS_SQL,
}

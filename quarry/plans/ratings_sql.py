"""Reference SQL (DuckDB dialect) for the ratings jobs, over the raw line tables as views.

Each constant states in plain SQL what one job returns, so that the Spark plan can
be checked against an independent engine. Lists are 1-based in DuckDB.
"""

# Shared steps: the valid rating lines and the distinct valid movie lines.
_INT = "CASE WHEN regexp_full_match({x}, '[ \\t]*[+-]?[0-9]+[ \\t]*') THEN TRY_CAST(trim({x}, ' \t') AS BIGINT) END"

VALID_RATINGS = f"""
rl AS (SELECT string_split(value, '::') AS p FROM rating_lines),
rv AS (SELECT len(p) AS nf, {_INT.format(x='p[1]')} AS user_id, {_INT.format(x='p[2]')} AS movie_id,
              {_INT.format(x='p[3]')} AS r, {_INT.format(x='p[4]')} AS secs FROM rl),
ratings AS (SELECT user_id, movie_id, CAST(r AS INTEGER) AS rating,
                   CASE WHEN secs IS NOT NULL THEN make_timestamp(secs * 1000000) END AS rated_at
            FROM rv WHERE nf >= 3 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND r BETWEEN 1 AND 5)
"""

ALL_MOVIES = f"""
mp AS (SELECT string_split(value, '::') AS p FROM movie_lines),
all_movies AS (SELECT {_INT.format(x='p[1]')} AS movie_id, p[2] AS title, p[3] AS genres
               FROM mp WHERE len(p) >= 3 AND {_INT.format(x='p[1]')} IS NOT NULL)
"""

DISTINCT_MOVIES = f"""
mpd AS (SELECT string_split(value, '::') AS p FROM (SELECT DISTINCT value FROM movie_lines)),
movies AS (SELECT {_INT.format(x='p[1]')} AS movie_id, p[2] AS title, p[3] AS genres
           FROM mpd WHERE len(p) >= 3 AND {_INT.format(x='p[1]')} IS NOT NULL)
"""

RECORD_COUNT_SQL = f"""
WITH {VALID_RATINGS},
ml AS (SELECT value, string_split(value, '::') AS p FROM movie_lines),
ul AS (SELECT value, string_split(value, '::') AS p FROM user_lines),
rr AS (SELECT value, string_split(value, '::') AS p FROM rating_lines)
SELECT 'movie_lines' AS table_name, count(*) AS lines, count(*) FILTER (WHERE value <> '') AS nonempty,
       count(*) FILTER (WHERE len(p) >= 3 AND {_INT.format(x='p[1]')} IS NOT NULL) AS parsed FROM ml
UNION ALL
SELECT 'user_lines', count(*), count(*) FILTER (WHERE value <> ''),
       count(*) FILTER (WHERE {_INT.format(x='p[1]')} IS NOT NULL) FROM ul
UNION ALL
SELECT 'rating_lines', (SELECT count(*) FROM rating_lines), (SELECT count(*) FROM rating_lines WHERE value <> ''),
       (SELECT count(*) FROM ratings)
"""

DAT_INGEST_SQL = f"WITH {VALID_RATINGS} SELECT user_id, movie_id, rating, rated_at FROM ratings"

DISTINCT_MOVIE_COUNT_SQL = f"WITH {VALID_RATINGS} SELECT count(DISTINCT movie_id) AS movies FROM ratings"

GENRE_MOVIE_COUNT_SQL = f"""
WITH {ALL_MOVIES}
SELECT 'Comedy' AS genre, 'exact' AS mode, count(DISTINCT movie_id) FILTER (WHERE genres = 'Comedy') AS movies
FROM all_movies
UNION ALL
SELECT 'Comedy', 'any', count(DISTINCT movie_id) FILTER (WHERE list_contains(string_split(genres, '|'), 'Comedy'))
FROM all_movies
"""

RATINGS_PER_USER_SQL = f"WITH {VALID_RATINGS} SELECT user_id, count(*) AS n FROM ratings GROUP BY user_id"

STAR_COUNTS_PER_USER_SQL = f"""
WITH {VALID_RATINGS}
SELECT user_id, count(*) FILTER (WHERE rating = 5) AS five_star, count(*) AS total FROM ratings GROUP BY user_id
"""

USER_RATING_TOTAL_SQL = f"""
WITH {VALID_RATINGS} SELECT CAST(1 AS BIGINT) AS user_id, count(*) FILTER (WHERE user_id = 1) AS n FROM ratings
"""

RATING_SUM_BY_TITLE_SQL = f"""
WITH {VALID_RATINGS}, {DISTINCT_MOVIES}
SELECT m.title, CAST(sum(r.rating) AS BIGINT) AS score, count(*) AS n
FROM ratings r JOIN (SELECT movie_id, title FROM movies WHERE genres = 'Comedy') m USING (movie_id)
GROUP BY m.title
"""

TOP_TITLE_IN_GENRE_SQL = f"""
WITH {VALID_RATINGS}, {DISTINCT_MOVIES},
s AS (SELECT m.title, CAST(sum(r.rating) AS BIGINT) AS score
      FROM ratings r JOIN (SELECT movie_id, title FROM movies WHERE genres = 'Comedy') m USING (movie_id)
      GROUP BY m.title)
SELECT CAST(1 AS INTEGER) AS place, title, score FROM s ORDER BY score DESC, title LIMIT 1
"""

MOST_ACTIVE_USER_SQL = f"""
WITH {VALID_RATINGS}
SELECT CAST(1 AS INTEGER) AS place, user_id, count(*) AS n FROM ratings GROUP BY user_id
ORDER BY n DESC, user_id LIMIT 1
"""

TOP_FIVE_STAR_USER_SQL = f"""
WITH {VALID_RATINGS}
SELECT CAST(1 AS INTEGER) AS place, user_id, count(*) FILTER (WHERE rating = 5) AS five_star, count(*) AS total
FROM ratings GROUP BY user_id ORDER BY five_star DESC, user_id LIMIT 1
"""

JOIN_MOVIE_RATINGS_SQL = f"""
WITH {VALID_RATINGS}, {DISTINCT_MOVIES}
SELECT r.user_id, r.movie_id, m.title, r.rating
FROM ratings r JOIN (SELECT movie_id, title FROM movies WHERE genres = 'Comedy') m USING (movie_id)
"""

USERS_RATED_ALL_SQL = f"""
WITH {VALID_RATINGS}
SELECT count(*) AS users FROM (
  SELECT user_id FROM ratings WHERE movie_id IN (2858, 356, 2329)
  GROUP BY user_id HAVING count(DISTINCT movie_id) = 3)
"""

USERS_RATED_AT_LEAST_SQL = f"""
WITH {VALID_RATINGS}
SELECT user_id, count(DISTINCT movie_id) AS matched FROM ratings WHERE movie_id IN (2858, 356, 2329)
GROUP BY user_id HAVING count(DISTINCT movie_id) >= 2
"""

MOVIE_PAIR_OVERLAP_SQL = f"""
WITH {VALID_RATINGS},
ids AS (SELECT unnest([356, 2329, 2858]) AS m),
pairs AS (SELECT a.m AS movie_a, b.m AS movie_b FROM ids a JOIN ids b ON a.m < b.m),
um AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE movie_id IN (356, 2329, 2858)),
c AS (SELECT p.movie_a, p.movie_b,
             count(DISTINCT u.user_id) FILTER (WHERE u.movie_id = p.movie_a
                 AND u.user_id IN (SELECT user_id FROM um WHERE movie_id = p.movie_b)) AS common,
             count(DISTINCT u.user_id) AS either
      FROM pairs p LEFT JOIN um u ON u.movie_id IN (p.movie_a, p.movie_b)
      GROUP BY p.movie_a, p.movie_b)
SELECT CAST(movie_a AS BIGINT) AS movie_a, CAST(movie_b AS BIGINT) AS movie_b, common, either,
       CASE WHEN either > 0 THEN common / either END AS jaccard FROM c
"""

MOVIE_RATING_STATS_SQL = f"""
WITH {VALID_RATINGS}, {ALL_MOVIES},
t AS (SELECT movie_id, min(title) AS title FROM all_movies GROUP BY movie_id)
SELECT r.movie_id, t.title, count(*) AS n, count(DISTINCT r.user_id) AS raters, avg(r.rating) AS mean
FROM ratings r LEFT JOIN t USING (movie_id) GROUP BY r.movie_id, t.title
"""

GENRE_RATING_STATS_SQL = f"""
WITH {VALID_RATINGS}, {ALL_MOVIES},
mg AS (SELECT DISTINCT movie_id, g AS genre FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS g
                                                  FROM all_movies) WHERE g <> ''),
pm AS (SELECT movie_id, count(*) AS n, sum(rating) AS s FROM ratings GROUP BY movie_id)
SELECT genre, count(*) AS movies, CAST(coalesce(sum(pm.n), 0) AS BIGINT) AS ratings, sum(pm.s) / sum(pm.n) AS mean
FROM mg LEFT JOIN pm USING (movie_id) GROUP BY genre
"""

USER_ACTIVITY_REPORT_SQL = f"""
WITH {VALID_RATINGS},
pu AS (SELECT user_id, count(*) AS n, count(*) FILTER (WHERE rating = 5) AS five FROM ratings GROUP BY user_id),
a AS (SELECT user_id, n FROM pu ORDER BY n DESC, user_id LIMIT 1),
s AS (SELECT user_id, five, n FROM pu ORDER BY five DESC, user_id LIMIT 1)
SELECT (SELECT count(*) FROM ratings) AS ratings_n, (SELECT count(DISTINCT movie_id) FROM ratings) AS movies_rated,
       (SELECT user_id FROM a) AS active_user, (SELECT n FROM a) AS active_n,
       (SELECT user_id FROM s) AS star_user, (SELECT five FROM s) AS star_n, (SELECT n FROM s) AS star_total
"""

POSTING_INDEX_SQL = f"""
WITH {VALID_RATINGS}
SELECT movie_id, list_sort(list(user_id)) AS postings, count(*) AS n FROM ratings GROUP BY movie_id
"""

INDEX_LOOKUP_SQL = f"WITH {VALID_RATINGS} SELECT movie_id, user_id FROM ratings WHERE movie_id = 2858"

INDEX_PREVIEW_SQL = f"""
WITH {VALID_RATINGS}
SELECT movie_id, list_sort(list(user_id)) AS postings, count(*) AS n FROM ratings GROUP BY movie_id
ORDER BY movie_id LIMIT 5
"""

RATINGS_UPSERT_SQL = f"""
WITH {VALID_RATINGS},
v AS (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                        ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rk,
                  count(*) OVER (PARTITION BY user_id, movie_id) AS versions FROM v)
SELECT user_id, movie_id, rating, rated_at, versions FROM ranked WHERE rk = 1
"""

RATING_STREAM_COUNTS_SQL = f"""
WITH {VALID_RATINGS}
SELECT movie_id, count(*) AS n, CAST(sum(rating) AS BIGINT) AS rating_sum, max(rated_at) AS last_rated_at
FROM ratings GROUP BY movie_id
"""

RATINGS_REPORT_SQL = f"""
WITH {VALID_RATINGS}, {DISTINCT_MOVIES},
s AS (SELECT m.title, CAST(sum(r.rating) AS BIGINT) AS score
      FROM ratings r JOIN (SELECT movie_id, title FROM movies WHERE genres = 'Comedy') m USING (movie_id)
      GROUP BY m.title),
top AS (SELECT title, score FROM s ORDER BY score DESC, title LIMIT 1)
SELECT (SELECT count(*) FROM movie_lines) AS movie_lines_n, (SELECT count(*) FROM user_lines) AS user_lines_n,
       (SELECT count(DISTINCT movie_id) FROM movies WHERE genres = 'Comedy') AS comedy_movies,
       (SELECT title FROM top) AS top_title, (SELECT score FROM top) AS top_score,
       (SELECT count(*) FROM (SELECT user_id FROM ratings WHERE movie_id IN (2858, 356, 2329)
                              GROUP BY user_id HAVING count(DISTINCT movie_id) = 3)) AS users_all_given
"""

GENRE_TOP_TITLES_SQL = f"""
WITH {VALID_RATINGS}, {DISTINCT_MOVIES},
mg AS (SELECT DISTINCT movie_id, g AS genre FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS g
                                                  FROM movies) WHERE g <> ''),
mt AS (SELECT DISTINCT movie_id, title FROM movies),
pm AS (SELECT movie_id, sum(rating) AS s FROM ratings GROUP BY movie_id),
gt AS (SELECT genre, title, CAST(sum(pm.s) AS BIGINT) AS score FROM mg JOIN mt USING (movie_id) JOIN pm USING (movie_id)
       GROUP BY genre, title),
r AS (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY score DESC, title) AS place FROM gt)
SELECT genre, CAST(place AS INTEGER) AS place, title, score FROM r WHERE place <= 3
"""

DELIMITED_SCAN_SQL = DAT_INGEST_SQL

USERS_RATED_ALL_INTERSECT_SQL = USERS_RATED_ALL_SQL

DISTINCT_ROWS_SQL = f"WITH {VALID_RATINGS} SELECT DISTINCT user_id, movie_id FROM ratings"

USER_GENRE_AFFINITY_SQL = f"""
WITH {VALID_RATINGS}, {ALL_MOVIES},
mg AS (SELECT DISTINCT movie_id, g AS genre FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS g
                                                  FROM all_movies) WHERE g <> ''),
t AS (SELECT user_id, count(*) AS total FROM ratings GROUP BY user_id),
n AS (SELECT r.user_id, mg.genre, count(*) AS n FROM ratings r JOIN mg USING (movie_id) GROUP BY r.user_id, mg.genre)
SELECT n.user_id, n.genre, n.n, n.n / t.total AS share FROM n JOIN t USING (user_id)
"""

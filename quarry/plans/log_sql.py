"""Reference SQL (DuckDB dialect) for the crawler log jobs, over ``crawl_log`` as a view.

The log grammar is restated with regular expressions: a lazy group up to the
first ``, `` or `` -- `` gives the same pieces as a bounded split.
"""

_SEP = "(?s)^(.*?)(?:, | -- )(.*)$"
_COLON = "(?s)^(.*?): (.*)$"

PIECES = f"""
l0 AS (SELECT file_name, line_no, value FROM crawl_log WHERE value <> ''),
l1 AS (SELECT *, regexp_matches(value, '{_SEP}') AS m1, regexp_extract(value, '{_SEP}', 1) AS a1,
              regexp_extract(value, '{_SEP}', 2) AS r1 FROM l0),
l2 AS (SELECT *, m1 AND regexp_matches(r1, '{_SEP}') AS m2, regexp_extract(r1, '{_SEP}', 1) AS a2,
              regexp_extract(r1, '{_SEP}', 2) AS r2 FROM l1),
l3 AS (SELECT *, m2 AND regexp_matches(r2, '{_SEP}') AS m3, regexp_extract(r2, '{_SEP}', 1) AS a3,
              regexp_extract(r2, '{_SEP}', 2) AS r3 FROM l2),
l4 AS (SELECT *, m3 AND regexp_matches(r3, '{_COLON}') AS m4, regexp_extract(r3, '{_COLON}', 1) AS a4,
              regexp_extract(r3, '{_COLON}', 2) AS r4 FROM l3),
pieces AS (
  SELECT file_name, line_no, value,
         CASE WHEN m1 THEN a1 ELSE value END AS f_level,
         CASE WHEN m2 THEN a2 WHEN m1 THEN r1 END AS f_time,
         CASE WHEN m3 THEN a3 WHEN m2 THEN r2 END AS f_client,
         CASE WHEN m4 THEN a4 WHEN m3 THEN r3 END AS f_stage,
         CASE WHEN m4 THEN r4 END AS f_rest,
         CAST(1 + CAST(m1 AS INT) + CAST(m2 AS INT) + CAST(m3 AS INT) + CAST(m4 AS INT) AS INTEGER) AS n_fields
  FROM l4)
"""

# Instant of `yyyy-MM-ddTHH:mm:ss` plus `Z`, `+HH:MM`, `+HHMM` or `+HH`; NULL when malformed.
_TS = """CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)')
  AND (substr({t}, 20) = 'Z' OR (CAST(substr({t}, 21, 2) AS INT) <= 18
       AND coalesce(TRY_CAST(right(replace(substr({t}, 23), ':', ''), 2) AS INT), 0) <= 59
       AND CAST(substr({t}, 21, 2) AS INT) * 60
           + coalesce(TRY_CAST(right(replace(substr({t}, 23), ':', ''), 2) AS INT), 0) <= 1080))
  THEN try_strptime(substr({t}, 1, 19), '%Y-%m-%dT%H:%M:%S')
       - (CASE WHEN substr({t}, 20) = 'Z' THEN 0
               ELSE (CASE WHEN substr({t}, 20, 1) = '-' THEN -1 ELSE 1 END)
                    * (CAST(substr({t}, 21, 2) AS INT) * 60
                       + coalesce(TRY_CAST(right(replace(substr({t}, 23), ':', ''), 2) AS INT), 0)) END)
         * INTERVAL 1 MINUTE END"""

ENTRIES = f"""
{PIECES},
typed AS (SELECT *, {_TS.format(t='f_time')} AS ts FROM pieces),
entries AS (
  SELECT file_name, line_no,
         CASE WHEN n_fields = 5 AND ts IS NOT NULL THEN f_level END AS debug_level,
         CASE WHEN n_fields = 5 AND ts IS NOT NULL THEN ts END AS timestamp,
         CASE WHEN n_fields = 5 AND ts IS NOT NULL THEN f_client END AS download_id,
         CASE WHEN n_fields = 5 AND ts IS NOT NULL THEN f_stage END AS retrieval_stage,
         CASE WHEN n_fields = 5 AND ts IS NOT NULL THEN f_rest END AS rest
  FROM typed)
"""

# The repository a message names: after the API marker, else the word after `Repo`, else the first word.
_MARK = "gitforge.example/repos/"
MENTIONS = f"""
{ENTRIES},
m0 AS (SELECT *, string_split(rest, '{_MARK}') AS parts FROM entries
       WHERE rest IS NOT NULL AND (contains(rest, 'Repo') OR contains(rest, 'repos'))),
m1 AS (SELECT *, CASE WHEN len(list_filter(parts[2:], lambda x: x <> '')) > 0 THEN parts[2] END AS after FROM m0),
m2 AS (SELECT *, CASE WHEN after = '' THEN '' WHEN replace(after, '?', '') = '' THEN NULL
                      ELSE split_part(after, '?', 1) END AS cut FROM m1),
m3 AS (SELECT *, regexp_replace(cut, '/+$', '') AS stripped,
              string_split(regexp_replace(rest, ' +$', ''), ' ') AS words FROM m2),
mentions AS (
  SELECT file_name, line_no, download_id, timestamp,
         CASE WHEN contains(rest, '{_MARK}') THEN
              CASE WHEN NOT contains(cut, '/') THEN cut WHEN stripped = '' THEN NULL
                   WHEN len(string_split(stripped, '/')) = 1 THEN stripped
                   ELSE string_split(stripped, '/')[1] || '/' || string_split(stripped, '/')[2] END
              ELSE CASE WHEN list_position(words, 'Repo') IS NULL THEN words[1]
                        ELSE words[list_position(words, 'Repo') + 1] END END AS repo
  FROM m3)
"""

_POS = "split_part(array_to_string(string_split({r}, '/')[5:6], '/'), '?', 1)"

SPLIT_LOG_FIELDS_SQL = f"""
WITH {PIECES}
SELECT file_name, line_no, f_level, f_time, f_client, f_stage, f_rest, n_fields FROM pieces
"""

PARSE_LOG_TIMESTAMPS_SQL = f"""
WITH {PIECES}
SELECT file_name, line_no, f_time AS ts_text, {_TS.format(t='f_time')} AS ts FROM pieces WHERE n_fields >= 2
"""

LOG_SCAN_STRICT_SQL = f"""
WITH {PIECES}
SELECT file_name, line_no, f_level AS debug_level, f_time AS timestamp, f_client AS download_id,
       f_stage AS retrieval_stage, f_rest AS rest
FROM pieces WHERE n_fields = 5 AND f_level IN ('DEBUG', 'INFO', 'WARN')
"""

CRAWL_LOG_INGEST_SQL = f"WITH {ENTRIES} SELECT * FROM entries"

CRAWL_LOG_STREAM_INGEST_SQL = CRAWL_LOG_INGEST_SQL

EXTRACT_REPO_NAMES_SQL = f"WITH {MENTIONS} SELECT * FROM mentions"

EXTRACT_REPO_POSITIONAL_SQL = f"""
WITH {ENTRIES}
SELECT file_name, line_no, download_id, {_POS.format(r='rest')} AS repo_pos FROM entries WHERE rest IS NOT NULL
"""

NORMALIZE_LOG_FIELDS_SQL = f"""
WITH {ENTRIES}
SELECT file_name, line_no, debug_level, timestamp,
       CASE WHEN starts_with(download_id, 'fetcher-') THEN substr(download_id, 9) ELSE download_id END AS download_id,
       CASE WHEN ends_with(retrieval_stage, '.rb') THEN substr(retrieval_stage, 1, len(retrieval_stage) - 3)
            ELSE retrieval_stage END AS retrieval_stage,
       rest
FROM entries
"""

MALFORMED_LINE_SUMMARY_SQL = f"""
WITH {ENTRIES},
bad AS (SELECT file_name, count(*) AS malformed FROM entries WHERE debug_level IS NULL GROUP BY file_name),
rep AS (SELECT file_name, sum(c - 1) AS repeated FROM (SELECT file_name, line_no, count(*) AS c FROM crawl_log
                                                      GROUP BY file_name, line_no) GROUP BY file_name)
SELECT c.file_name, count(*) AS lines, count(*) FILTER (WHERE value = '') AS empty,
       CAST(coalesce(any_value(bad.malformed), 0) AS BIGINT) AS malformed, CAST(any_value(rep.repeated) AS BIGINT) AS repeated
FROM crawl_log c LEFT JOIN bad USING (file_name) LEFT JOIN rep USING (file_name) GROUP BY c.file_name
"""

LOG_LINE_DEDUP_SQL = """
SELECT file_name, line_no, any_value(value) AS value FROM crawl_log GROUP BY file_name, line_no
"""

CLIENT_REPO_COUNT_SQL = f"""
WITH {MENTIONS}
SELECT 'fetcher-7' AS client, count(DISTINCT repo) FILTER (WHERE download_id = 'fetcher-7') AS repos FROM mentions
"""

CLIENT_REPO_COUNT_INDEXED_SQL = CLIENT_REPO_COUNT_SQL

CLIENT_REPO_REPORT_SQL = f"""
WITH {MENTIONS},
c AS (SELECT count(DISTINCT repo) FILTER (WHERE download_id = 'fetcher-7') AS n FROM mentions)
SELECT 'fetcher-7' AS client, n AS repos_by_scan, n AS repos_by_index FROM c
"""

REPOS_PER_CLIENT_SQL = f"""
WITH {MENTIONS}
SELECT download_id AS client, count(*) AS lines, count(DISTINCT repo) AS repos FROM mentions
WHERE download_id IS NOT NULL GROUP BY download_id
"""

CLIENT_REPO_GROUPS_SQL = f"""
WITH {ENTRIES},
p AS (SELECT {_POS.format(r='rest')} AS repo FROM entries WHERE rest IS NOT NULL AND download_id = 'fetcher-7')
SELECT repo, count(*) AS n FROM p WHERE repo <> '' GROUP BY repo
"""

STRICT_LOG_REPORT_SQL = f"""
WITH {PIECES},
p AS (SELECT {_POS.format(r='f_rest')} AS repo FROM pieces
      WHERE n_fields = 5 AND f_level IN ('DEBUG', 'INFO', 'WARN') AND f_client = 'fetcher-7')
SELECT repo, count(*) AS n FROM p WHERE repo <> '' GROUP BY repo
"""

LEVEL_COUNTS_BY_CLIENT_SQL = f"""
WITH {ENTRIES} SELECT download_id, debug_level, count(*) AS n FROM entries GROUP BY download_id, debug_level
"""

STAGE_ERROR_SHARE_SQL = f"""
WITH {ENTRIES},
s AS (SELECT retrieval_stage, count(*) AS lines, count(*) FILTER (WHERE debug_level = 'ERROR') AS errors,
             count(*) FILTER (WHERE debug_level = 'WARN') AS warnings
      FROM entries WHERE retrieval_stage IS NOT NULL GROUP BY retrieval_stage)
SELECT retrieval_stage, lines, errors, warnings, errors / lines AS error_share, warnings / lines AS warn_share FROM s
"""

CLIENT_SESSIONS_SQL = f"""
WITH {ENTRIES},
e AS (SELECT download_id AS client, timestamp AS ts FROM entries WHERE download_id IS NOT NULL AND timestamp IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
      FROM e WINDOW w AS (PARTITION BY client ORDER BY ts)),
s AS (SELECT *, sum(new) OVER (PARTITION BY client ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT client, min(ts) AS session_start, max(ts) AS session_end, count(*) AS lines FROM s GROUP BY client, sid
"""

RECORD_INDEX_SQL = f"""
WITH {ENTRIES}
SELECT download_id AS index_key, file_name, line_no, debug_level, timestamp, download_id, retrieval_stage, rest
FROM entries
"""

RECORD_INDEX_LOOKUP_SQL = f"""
WITH {ENTRIES}
SELECT download_id AS index_key, file_name, line_no, debug_level, timestamp, download_id, retrieval_stage, rest
FROM entries WHERE download_id = 'fetcher-7'
"""

LOG_WINDOW_COUNTS_SQL = f"""
WITH {ENTRIES},
w AS (SELECT time_bucket(INTERVAL 10 MINUTE, timestamp, TIMESTAMP '1970-01-01') AS window_start, download_id,
             debug_level FROM entries WHERE timestamp IS NOT NULL)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, download_id, debug_level, count(*) AS n
FROM w GROUP BY window_start, download_id, debug_level
"""

REPO_FIRST_SEEN_SQL = f"""
WITH {MENTIONS},
r AS (SELECT * FROM mentions WHERE repo IS NOT NULL AND timestamp IS NOT NULL)
SELECT repo, min(timestamp) AS first_seen, arg_min(download_id, (timestamp, download_id)) AS first_client,
       count(*) AS mentions
FROM r GROUP BY repo
"""

LOG_SCAN_SQL = CRAWL_LOG_INGEST_SQL

CLIENT_ERROR_BURSTS_SQL = f"""
WITH {ENTRIES},
w AS (SELECT download_id AS client, time_bucket(INTERVAL 10 MINUTE, timestamp, TIMESTAMP '1970-01-01') AS window_start,
             count(*) AS lines, count(*) FILTER (WHERE debug_level = 'ERROR') AS errors
      FROM entries WHERE download_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL),
c AS (SELECT client, sum(errors) / sum(lines) AS client_share FROM w GROUP BY client)
SELECT w.client, w.window_start, w.window_start + INTERVAL 10 MINUTE AS window_end, w.lines, w.errors,
       w.errors / w.lines AS share, c.client_share
FROM w JOIN c USING (client) WHERE w.errors >= 2 AND w.errors / w.lines >= 3.0 * c.client_share
"""

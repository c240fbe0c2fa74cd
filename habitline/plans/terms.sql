-- The library's vocabulary as DuckDB common table expressions, shared by the SQL of all queries.
all_lines AS (
    SELECT 'log' AS source, * FROM click_log_lines
    UNION ALL
    SELECT 'increment', * FROM click_log_increment
),
all_parsed AS (
    SELECT * EXCLUDE (f), len(f)::INTEGER AS n_fields, len(f) >= 4 AS is_click,
        f[1] AS uid, f[2] AS url, f[3] AS referrer, f[4] AS ts_raw, f[5] AS title
    FROM (
        SELECT *, string_split(
            regexp_replace(coalesce(line, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9)
        ) AS f
        FROM all_lines
    )
),
url_hosts AS (
    SELECT address, CASE WHEN len(pieces) = 2 THEN pieces[1] ELSE authority END AS host
    FROM (
        SELECT address, split_part(address, '/', 3) AS authority,
            string_split(rtrim(authority, ':'), ':') AS pieces
        FROM (SELECT url AS address FROM all_parsed UNION SELECT referrer FROM all_parsed)
        WHERE starts_with(address, 'http://') AND rtrim(address, '/') <> 'http:'
    )
),
rule_lines AS (
    SELECT *, string_split(rtrim(coalesce(line, ''), chr(9)), chr(9)) AS pieces
    FROM (
        SELECT 'current' AS edition, * FROM host_rule_lines
        UNION ALL
        SELECT 'draft', * FROM draft_rule_lines
    )
),
written_rules AS (
    SELECT edition, rule_no, starts_with(pieces[1], '*.') AS is_wildcard, pieces[2] AS category,
        CASE WHEN is_wildcard THEN pieces[1][3:] ELSE pieces[1] END AS pattern
    FROM rule_lines WHERE len(pieces) = 2
),
ranked_rules AS (
    SELECT *, CASE WHEN is_wildcard THEN max(rule_no) OVER repeats
                   ELSE min(rule_no) OVER repeats END AS effective_rule_no
    FROM written_rules WINDOW repeats AS (PARTITION BY edition, pattern, is_wildcard)
),
all_rules AS (SELECT * FROM ranked_rules WHERE rule_no = effective_rule_no),
rules AS (SELECT rule_no, pattern, is_wildcard, category FROM all_rules WHERE edition = 'current'),
all_matches AS (
    SELECT host, r.*, row_number() OVER (
        PARTITION BY edition, host ORDER BY is_wildcard, length(pattern) DESC, pattern
    ) AS precedence
    FROM (SELECT DISTINCT host FROM url_hosts)
    JOIN all_rules r ON CASE WHEN is_wildcard THEN contains(host, pattern) ELSE host = pattern END
),
matches AS (SELECT * FROM all_matches WHERE edition = 'current'),
winners AS (SELECT * FROM matches WHERE precedence = 1),
draft_winners AS (SELECT * FROM all_matches WHERE edition = 'draft' AND precedence = 1),
all_clicks AS (
    SELECT p.*, h.host, r.host AS referrer_host, w.category, w.rule_no, w.pattern, w.is_wildcard,
        CASE WHEN regexp_full_match(ts_raw, '[+-]?[0-9]+')
              AND TRY_CAST(ts_raw AS BIGINT) BETWEEN -62135510400 AND 253402214399
             THEN TRY_CAST(ts_raw AS BIGINT) END AS epoch_s,
        DATE '1970-01-01' + floor(epoch_s / 86400)::INTEGER AS day
    FROM all_parsed p
    LEFT JOIN url_hosts h ON h.address = p.url
    LEFT JOIN url_hosts r ON r.address = p.referrer
    LEFT JOIN winners w ON w.host = h.host
    WHERE is_click
),
all_visits AS (SELECT * FROM all_clicks WHERE epoch_s IS NOT NULL AND category IS NOT NULL),
all_statuses AS (
    SELECT source, line_id, 'short_line' AS status FROM all_parsed WHERE NOT is_click
    UNION ALL
    SELECT source, line_id,
        CASE WHEN host IS NULL THEN 'bad_url' WHEN category IS NULL THEN 'unclassified'
             WHEN ts_raw = '' THEN 'empty_ts' WHEN epoch_s IS NULL THEN 'bad_ts' ELSE 'ok' END
    FROM all_clicks
),
parsed AS (SELECT * FROM all_parsed WHERE source = 'log'),
clicks AS (SELECT * EXCLUDE (source) FROM all_clicks WHERE source = 'log'),
dated AS (SELECT * FROM clicks WHERE epoch_s IS NOT NULL),
visits AS (SELECT * FROM dated WHERE category IS NOT NULL),
visit_days AS (SELECT DISTINCT uid, category, day FROM visits),
activity AS (
    SELECT uid, category, count(DISTINCT day) AS active_days, count(*) AS n_visits
    FROM visits GROUP BY ALL
),
members AS (SELECT category, uid FROM activity WHERE active_days >= 3),
audience AS (SELECT category, count(*) AS users FROM members GROUP BY ALL),
user_total AS (SELECT count(DISTINCT uid) AS total_users FROM clicks),
summary AS (
    SELECT file_path,
        CASE WHEN len(f) = 2 THEN f[1] END AS category,
        CASE WHEN len(f) = 2 THEN f[2] END AS uid,
        CASE WHEN len(f) = 1 AND regexp_full_match(f[1], '[+-]?[0-9]+')
             THEN TRY_CAST(f[1] AS BIGINT) END AS total
    FROM (
        SELECT file_path, string_split(
            regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9)
        ) AS f
        FROM summary_lines
    )
)

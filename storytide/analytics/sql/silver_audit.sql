WITH totals AS (
    SELECT 'story_snapshots' AS table_name, count(*) AS checked,
        count(*) - count(DISTINCT (story_id, poll_id)) AS "key is unique",
        count(*) - count(COLUMNS(* EXCLUDE (url, domain, author))) AS "\0 is set",
        count(*) FILTER (domain IS DISTINCT FROM regexp_replace(
            nullif(regexp_extract(url, '^(?:https?://)?([^/:]+)', 1), ''), '^www\.', ''))
            AS "domain follows from url"
    FROM story_snapshots
    UNION ALL BY NAME
    SELECT 'story_comments' AS table_name, count(*) AS checked,
        count(*) - count(DISTINCT comment_id) AS "key is unique",
        count(*) - count(COLUMNS(* EXCLUDE (author, text))) AS "\0 is set"
    FROM story_comments
)
SELECT table_name, rule, checked, violations
FROM (UNPIVOT totals ON COLUMNS(* EXCLUDE (table_name, checked)) INTO NAME rule VALUE violations)

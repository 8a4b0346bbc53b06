-- Periods of unchanged state over the tables snapshots (issue_id, ord, status, severity,
-- repository_id) and runs (ord, ts).
WITH marked AS (
    SELECT *,
        lag(ord) OVER line IS DISTINCT FROM ord - 1
        OR lag(status) OVER line IS DISTINCT FROM status
        OR lag(severity) OVER line IS DISTINCT FROM severity
        OR lag(repository_id) OVER line IS DISTINCT FROM repository_id AS starts
    FROM snapshots
    WINDOW line AS (PARTITION BY issue_id ORDER BY ord)
), numbered AS (
    SELECT *, sum(starts::int) OVER (PARTITION BY issue_id ORDER BY ord) AS series FROM marked
), folded AS (
    SELECT issue_id, any_value(status) AS status, any_value(severity) AS severity, any_value(repository_id) AS repository_id,
        min(ord) AS first, max(ord) AS last, count(*) AS runs
    FROM numbered
    GROUP BY issue_id, series
)
SELECT issue_id, status, severity, repository_id, f.ts AS valid_from, n.ts AS valid_to, runs,
    CASE WHEN n.ts IS NULL THEN NULL
        WHEN EXISTS (SELECT 1 FROM snapshots s WHERE s.issue_id = folded.issue_id AND s.ord = folded.last + 1) THEN 'changed'
        ELSE 'missing' END AS ended_by
FROM folded
JOIN runs f ON f.ord = folded.first
LEFT JOIN runs n ON n.ord = folded.last + 1

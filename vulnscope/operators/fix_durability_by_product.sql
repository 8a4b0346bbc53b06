-- Fixes that did not hold for 28 days, over the tables events (event_id, issue_id, event_ts,
-- severity, previous_status, new_status, is_baseline), event_products (event_id, product_id,
-- product_name) and parameters (as_of).
WITH active AS (
    SELECT unnest(['new_issue', 'recurrent', 'confirmed', 'check_required', 'risk_accepted', 'reopened', 'security-debt']) AS status
), fixes AS (
    SELECT event_id, severity, EXISTS (
        SELECT 1 FROM events e
        WHERE e.issue_id = f.issue_id AND e.new_status IN (SELECT status FROM active)
            AND e.event_ts > f.event_ts AND e.event_ts <= f.event_ts + INTERVAL 28 DAY
    ) AS failed
    FROM events f
    WHERE new_status = 'fixed' AND NOT is_baseline AND previous_status IN (SELECT status FROM active)
        AND event_ts <= (SELECT as_of FROM parameters) - INTERVAL 28 DAY
)
SELECT product_id, severity, max(product_name) AS product_name, count(*) AS fixes,
    count(*) FILTER (failed) AS failed, 100.0::double * count(*) FILTER (failed) / count(*) AS failed_pct
FROM fixes JOIN event_products USING (event_id)
GROUP BY product_id, severity

-- Page-chain completeness per (run_id, source_id), for DuckDB over the landed
-- tables registered as views; it states what audit_export_pages returns.
WITH pages AS (
    SELECT run_id, source_id, page_offset,
           count(*) AS page_items,
           bool_or(has_next) AS has_next,
           max(total_count) AS total_count
    FROM finding_items
    GROUP BY run_id, source_id, page_offset
), chain AS (
    SELECT *,
           sum(page_items) OVER (PARTITION BY run_id, source_id ORDER BY page_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS received,
           row_number() OVER (PARTITION BY run_id, source_id ORDER BY page_offset) - 1 AS idx,
           row_number() OVER (PARTITION BY run_id, source_id ORDER BY page_offset DESC) AS from_end
    FROM pages
), shards AS (
    SELECT run_id, source_id,
           CAST(count(*) AS INTEGER) AS pages,
           CAST(sum(page_items) AS BIGINT) AS items,
           bool_and(page_offset = idx * 60) AS in_place,
           bool_or(from_end = 1 AND CASE
               WHEN has_next IS NOT NULL THEN NOT has_next
               ELSE (total_count IS NOT NULL AND received >= total_count) OR page_items < 60
           END) AS last_ends
    FROM chain
    GROUP BY run_id, source_id
)
SELECT s.run_id, s.source_id, s.pages, s.items,
       m.run_id IS NOT NULL AS has_manifest,
       s.in_place AND s.last_ends AS chain_complete,
       m.run_id IS NOT NULL AND s.in_place AND s.last_ends AS accepted
FROM shards s
LEFT JOIN (SELECT DISTINCT run_id FROM scan_runs) m ON m.run_id = s.run_id

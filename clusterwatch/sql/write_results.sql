-- write_results
WITH c AS (SELECT count(DISTINCT cluster) AS k FROM detector_centers WHERE model_id = 101),
v AS (SELECT count(*) AS n FROM (SELECT DISTINCT pos FROM label_vocab))
SELECT 'feature_ranges' AS table_name, CAST(38 AS BIGINT) AS row_count
UNION ALL SELECT 'cluster_sizes', CAST(k AS BIGINT) FROM c
UNION ALL SELECT 'cluster_thresholds', CAST(k AS BIGINT) FROM c
UNION ALL SELECT 'cluster_label_counts', CAST(c.k * v.n AS BIGINT) FROM c CROSS JOIN v
UNION ALL SELECT 'evaluation_report', CAST(4 AS BIGINT)

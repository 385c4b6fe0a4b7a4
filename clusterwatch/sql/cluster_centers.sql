-- cluster_centers
WITH c AS (SELECT DISTINCT model_id, cluster, center FROM detector_centers),
names AS (SELECT DISTINCT model_id, pos, feature FROM detector_ranges),
x AS (SELECT model_id, cluster, CAST(generate_subscripts(center, 1) AS INTEGER) AS pos, unnest(center) AS value FROM c)
SELECT x.model_id, x.cluster, x.pos, n.feature, CAST(x.value AS DOUBLE) AS value FROM x LEFT JOIN names n ON x.model_id = n.model_id AND x.pos = n.pos

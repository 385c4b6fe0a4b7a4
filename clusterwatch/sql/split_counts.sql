-- split_counts
WITH s AS (
  SELECT CASE WHEN bucket < 65 THEN 'train' WHEN bucket < 80 THEN 'eval' ELSE 'test' END AS split, label = 'normal.' AS is_normal
  FROM (SELECT label, CAST(CAST('0x' || substr(md5('42:' || CAST(conn_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 AS INTEGER) AS bucket FROM conn_records WHERE label IS NOT NULL)),
g AS (SELECT * FROM (VALUES ('train', true), ('train', false), ('eval', true), ('eval', false), ('test', true), ('test', false)) t(split, is_normal))
SELECT g.split, g.is_normal, CAST(count(s.split) AS BIGINT) AS n_rows, (g.is_normal OR g.split <> 'train') AS used
FROM g LEFT JOIN s ON g.split = s.split AND g.is_normal = s.is_normal GROUP BY g.split, g.is_normal

-- label_counts
WITH v AS (SELECT DISTINCT pos, label FROM label_vocab),
firstpos AS (SELECT lower(label) AS key, min(pos) AS pos FROM v GROUP BY lower(label)),
c AS (SELECT f.pos, count(*) AS n FROM conn_records r JOIN firstpos f ON lower(r.label) = f.key GROUP BY f.pos)
SELECT v.pos, v.label, CAST(coalesce(c.n, 0) AS BIGINT) AS n FROM v LEFT JOIN c ON v.pos = c.pos

-- weighted_split
SELECT conn_id, bucket, CASE WHEN bucket < 65 THEN 'train' WHEN bucket < 80 THEN 'eval' ELSE 'test' END AS split
FROM (SELECT conn_id, CAST(CAST('0x' || substr(md5('42:' || CAST(conn_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 AS INTEGER) AS bucket FROM conn_records)

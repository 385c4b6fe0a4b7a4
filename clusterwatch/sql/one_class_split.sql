-- one_class_split
SELECT conn_id, split, is_normal FROM (
  SELECT conn_id, CASE WHEN bucket < 65 THEN 'train' WHEN bucket < 80 THEN 'eval' ELSE 'test' END AS split, label = 'normal.' AS is_normal
  FROM (SELECT conn_id, label, CAST(CAST('0x' || substr(md5('42:' || CAST(conn_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 AS INTEGER) AS bucket FROM conn_records WHERE label IS NOT NULL))
WHERE is_normal OR split <> 'train'

-- select_labels
SELECT conn_id, label FROM conn_records WHERE label = 'normal.' AND CAST(CAST('0x' || substr(md5('42:' || CAST(conn_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 AS INTEGER) < 65

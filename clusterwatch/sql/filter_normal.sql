-- filter_normal
SELECT conn_id, label FROM conn_records WHERE label = 'normal.'

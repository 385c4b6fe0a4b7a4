-- filter_anomalous
SELECT conn_id, label FROM conn_records WHERE label IS NOT NULL AND label <> 'normal.'

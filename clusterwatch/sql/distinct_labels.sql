-- distinct_labels
SELECT label, CAST(count(*) AS BIGINT) AS n_rows FROM conn_records WHERE label IS NOT NULL GROUP BY label

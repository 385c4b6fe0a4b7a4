-- lines_to_tokens
SELECT line_id, CAST(len(string_split(line, ',')) AS INTEGER) AS n_tokens, string_split(line, ',') AS tokens
FROM (SELECT line_id, any_value(line) AS line FROM conn_lines GROUP BY line_id)

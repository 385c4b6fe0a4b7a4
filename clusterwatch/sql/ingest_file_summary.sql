-- ingest_file_summary
WITH dl AS (SELECT line_id, any_value(file_name) AS file_name, any_value(line_no) AS line_no, any_value(line) AS line, count(*) AS copies FROM conn_lines GROUP BY line_id),
cl AS (SELECT *, regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r+$', '') AS clean FROM dl),
st AS (SELECT *, string_split(clean, ',') AS fields,
  CASE WHEN clean = '' OR starts_with(clean, '#') OR string_split(clean, ',')[1] = 'duration' THEN 'skipped'
       WHEN len(string_split(clean, ',')) = 42 THEN 'accepted' ELSE 'quarantined' END AS status FROM cl)
SELECT file_name, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(*) FILTER (WHERE status = 'accepted') AS BIGINT) AS accepted,
  CAST(count(*) FILTER (WHERE status = 'quarantined') AS BIGINT) AS quarantined, CAST(count(*) FILTER (WHERE status = 'skipped') AS BIGINT) AS skipped,
  CAST(sum(copies - 1) AS BIGINT) AS repeated FROM st GROUP BY file_name

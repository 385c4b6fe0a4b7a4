-- assign_clusters
WITH p AS (SELECT conn_id, label, CAST(CAST('0x' || substr(md5('42:' || CAST(conn_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 AS INTEGER) AS bucket, (CASE WHEN t_duration IS NULL THEN NULL WHEN regexp_matches(t_duration, '^[+-]?NaN$') OR lower(t_duration) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_duration, '^[+]?Infinity$') OR lower(t_duration) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_duration, '^-Infinity$') OR lower(t_duration) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_duration, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_duration, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_duration, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_duration, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END) AS v_duration, (CASE WHEN t_src_bytes IS NULL THEN NULL WHEN regexp_matches(t_src_bytes, '^[+-]?NaN$') OR lower(t_src_bytes) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_src_bytes, '^[+]?Infinity$') OR lower(t_src_bytes) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_src_bytes, '^-Infinity$') OR lower(t_src_bytes) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_src_bytes, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_src_bytes, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_src_bytes, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_src_bytes, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END) AS v_src_bytes, (CASE WHEN t_dst_bytes IS NULL THEN NULL WHEN regexp_matches(t_dst_bytes, '^[+-]?NaN$') OR lower(t_dst_bytes) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_dst_bytes, '^[+]?Infinity$') OR lower(t_dst_bytes) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_bytes, '^-Infinity$') OR lower(t_dst_bytes) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_bytes, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_dst_bytes, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_dst_bytes, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_dst_bytes, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END) AS v_dst_bytes, (CASE WHEN t_land IS NULL THEN NULL WHEN regexp_matches(t_land, '^[+-]?NaN$') OR lower(t_land) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_land, '^[+]?Infinity$') OR lower(t_land) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_land, '^-Infinity$') OR lower(t_land) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_land, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_land, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_land, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_land, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END) AS v_land, (CASE WHEN t_wrong_fragment IS NULL THEN NULL WHEN regexp_matches(t_wrong_fragment, '^[+-]?NaN$') OR lower(t_wrong_fragment) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_wrong_fragment, '^[+]?Infinity$') OR lower(t_wrong_fragment) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_wrong_fragment, '^-Infinity$') OR lower(t_wrong_fragment) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_wrong_fragment, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_wrong_fragment, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_wrong_fragment, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_wrong_fragment, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END) AS v_wrong_fragment, (CASE WHEN t_urgent IS NULL THEN NULL WHEN regexp_matches(t_urgent, '^[+-]?NaN$') OR lower(t_urgent) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_urgent, '^[+]?Infinity$') OR lower(t_urgent) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_urgent, '^-Infinity$') OR lower(t_urgent) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_urgent, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_urgent, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_urgent, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_urgent, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END) AS v_urgent, (CASE WHEN t_hot IS NULL THEN NULL WHEN regexp_matches(t_hot, '^[+-]?NaN$') OR lower(t_hot) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_hot, '^[+]?Infinity$') OR lower(t_hot) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_hot, '^-Infinity$') OR lower(t_hot) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_hot, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_hot, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_hot, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_hot, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END) AS v_hot, (CASE WHEN t_num_failed_logins IS NULL THEN NULL WHEN regexp_matches(t_num_failed_logins, '^[+-]?NaN$') OR lower(t_num_failed_logins) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_num_failed_logins, '^[+]?Infinity$') OR lower(t_num_failed_logins) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_num_failed_logins, '^-Infinity$') OR lower(t_num_failed_logins) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_num_failed_logins, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_num_failed_logins, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_num_failed_logins, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_num_failed_logins, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END) AS v_num_failed_logins, (CASE WHEN t_logged_in IS NULL THEN NULL WHEN regexp_matches(t_logged_in, '^[+-]?NaN$') OR lower(t_logged_in) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_logged_in, '^[+]?Infinity$') OR lower(t_logged_in) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_logged_in, '^-Infinity$') OR lower(t_logged_in) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_logged_in, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_logged_in, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_logged_in, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_logged_in, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END) AS v_logged_in, (CASE WHEN t_num_compromised IS NULL THEN NULL WHEN regexp_matches(t_num_compromised, '^[+-]?NaN$') OR lower(t_num_compromised) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_num_compromised, '^[+]?Infinity$') OR lower(t_num_compromised) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_num_compromised, '^-Infinity$') OR lower(t_num_compromised) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_num_compromised, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_num_compromised, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_num_compromised, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_num_compromised, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END) AS v_num_compromised, (CASE WHEN t_root_shell IS NULL THEN NULL WHEN regexp_matches(t_root_shell, '^[+-]?NaN$') OR lower(t_root_shell) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_root_shell, '^[+]?Infinity$') OR lower(t_root_shell) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_root_shell, '^-Infinity$') OR lower(t_root_shell) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_root_shell, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_root_shell, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_root_shell, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_root_shell, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END) AS v_root_shell, (CASE WHEN t_su_attempted IS NULL THEN NULL WHEN regexp_matches(t_su_attempted, '^[+-]?NaN$') OR lower(t_su_attempted) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_su_attempted, '^[+]?Infinity$') OR lower(t_su_attempted) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_su_attempted, '^-Infinity$') OR lower(t_su_attempted) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_su_attempted, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_su_attempted, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_su_attempted, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_su_attempted, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END) AS v_su_attempted, (CASE WHEN t_num_root IS NULL THEN NULL WHEN regexp_matches(t_num_root, '^[+-]?NaN$') OR lower(t_num_root) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_num_root, '^[+]?Infinity$') OR lower(t_num_root) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_num_root, '^-Infinity$') OR lower(t_num_root) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_num_root, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_num_root, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_num_root, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_num_root, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END) AS v_num_root, (CASE WHEN t_num_file_creations IS NULL THEN NULL WHEN regexp_matches(t_num_file_creations, '^[+-]?NaN$') OR lower(t_num_file_creations) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_num_file_creations, '^[+]?Infinity$') OR lower(t_num_file_creations) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_num_file_creations, '^-Infinity$') OR lower(t_num_file_creations) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_num_file_creations, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_num_file_creations, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_num_file_creations, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_num_file_creations, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END) AS v_num_file_creations, (CASE WHEN t_num_shells IS NULL THEN NULL WHEN regexp_matches(t_num_shells, '^[+-]?NaN$') OR lower(t_num_shells) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_num_shells, '^[+]?Infinity$') OR lower(t_num_shells) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_num_shells, '^-Infinity$') OR lower(t_num_shells) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_num_shells, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_num_shells, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_num_shells, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_num_shells, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END) AS v_num_shells, (CASE WHEN t_num_access_files IS NULL THEN NULL WHEN regexp_matches(t_num_access_files, '^[+-]?NaN$') OR lower(t_num_access_files) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_num_access_files, '^[+]?Infinity$') OR lower(t_num_access_files) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_num_access_files, '^-Infinity$') OR lower(t_num_access_files) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_num_access_files, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_num_access_files, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_num_access_files, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_num_access_files, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END) AS v_num_access_files, (CASE WHEN t_num_outbound_cmds IS NULL THEN NULL WHEN regexp_matches(t_num_outbound_cmds, '^[+-]?NaN$') OR lower(t_num_outbound_cmds) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_num_outbound_cmds, '^[+]?Infinity$') OR lower(t_num_outbound_cmds) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_num_outbound_cmds, '^-Infinity$') OR lower(t_num_outbound_cmds) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_num_outbound_cmds, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_num_outbound_cmds, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_num_outbound_cmds, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_num_outbound_cmds, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END) AS v_num_outbound_cmds, (CASE WHEN t_is_host_login IS NULL THEN NULL WHEN regexp_matches(t_is_host_login, '^[+-]?NaN$') OR lower(t_is_host_login) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_is_host_login, '^[+]?Infinity$') OR lower(t_is_host_login) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_is_host_login, '^-Infinity$') OR lower(t_is_host_login) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_is_host_login, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_is_host_login, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_is_host_login, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_is_host_login, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END) AS v_is_host_login, (CASE WHEN t_is_guest_login IS NULL THEN NULL WHEN regexp_matches(t_is_guest_login, '^[+-]?NaN$') OR lower(t_is_guest_login) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_is_guest_login, '^[+]?Infinity$') OR lower(t_is_guest_login) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_is_guest_login, '^-Infinity$') OR lower(t_is_guest_login) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_is_guest_login, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_is_guest_login, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_is_guest_login, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_is_guest_login, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END) AS v_is_guest_login, (CASE WHEN t_count IS NULL THEN NULL WHEN regexp_matches(t_count, '^[+-]?NaN$') OR lower(t_count) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_count, '^[+]?Infinity$') OR lower(t_count) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_count, '^-Infinity$') OR lower(t_count) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_count, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_count, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_count, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_count, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END) AS v_count, (CASE WHEN t_srv_count IS NULL THEN NULL WHEN regexp_matches(t_srv_count, '^[+-]?NaN$') OR lower(t_srv_count) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_srv_count, '^[+]?Infinity$') OR lower(t_srv_count) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_srv_count, '^-Infinity$') OR lower(t_srv_count) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_srv_count, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_srv_count, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_srv_count, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_srv_count, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END) AS v_srv_count, (CASE WHEN t_serror_rate IS NULL THEN NULL WHEN regexp_matches(t_serror_rate, '^[+-]?NaN$') OR lower(t_serror_rate) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_serror_rate, '^[+]?Infinity$') OR lower(t_serror_rate) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_serror_rate, '^-Infinity$') OR lower(t_serror_rate) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_serror_rate, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_serror_rate, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_serror_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_serror_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END) AS v_serror_rate, (CASE WHEN t_srv_serror_rate IS NULL THEN NULL WHEN regexp_matches(t_srv_serror_rate, '^[+-]?NaN$') OR lower(t_srv_serror_rate) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_srv_serror_rate, '^[+]?Infinity$') OR lower(t_srv_serror_rate) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_srv_serror_rate, '^-Infinity$') OR lower(t_srv_serror_rate) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_srv_serror_rate, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_srv_serror_rate, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_srv_serror_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_srv_serror_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END) AS v_srv_serror_rate, (CASE WHEN t_rerror_rate IS NULL THEN NULL WHEN regexp_matches(t_rerror_rate, '^[+-]?NaN$') OR lower(t_rerror_rate) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_rerror_rate, '^[+]?Infinity$') OR lower(t_rerror_rate) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_rerror_rate, '^-Infinity$') OR lower(t_rerror_rate) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_rerror_rate, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_rerror_rate, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_rerror_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_rerror_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END) AS v_rerror_rate, (CASE WHEN t_srv_rerror_rate IS NULL THEN NULL WHEN regexp_matches(t_srv_rerror_rate, '^[+-]?NaN$') OR lower(t_srv_rerror_rate) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_srv_rerror_rate, '^[+]?Infinity$') OR lower(t_srv_rerror_rate) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_srv_rerror_rate, '^-Infinity$') OR lower(t_srv_rerror_rate) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_srv_rerror_rate, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_srv_rerror_rate, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_srv_rerror_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_srv_rerror_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END) AS v_srv_rerror_rate, (CASE WHEN t_same_srv_rate IS NULL THEN NULL WHEN regexp_matches(t_same_srv_rate, '^[+-]?NaN$') OR lower(t_same_srv_rate) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_same_srv_rate, '^[+]?Infinity$') OR lower(t_same_srv_rate) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_same_srv_rate, '^-Infinity$') OR lower(t_same_srv_rate) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_same_srv_rate, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_same_srv_rate, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_same_srv_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_same_srv_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END) AS v_same_srv_rate, (CASE WHEN t_diff_srv_rate IS NULL THEN NULL WHEN regexp_matches(t_diff_srv_rate, '^[+-]?NaN$') OR lower(t_diff_srv_rate) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_diff_srv_rate, '^[+]?Infinity$') OR lower(t_diff_srv_rate) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_diff_srv_rate, '^-Infinity$') OR lower(t_diff_srv_rate) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_diff_srv_rate, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_diff_srv_rate, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_diff_srv_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_diff_srv_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END) AS v_diff_srv_rate, (CASE WHEN t_srv_diff_host_rate IS NULL THEN NULL WHEN regexp_matches(t_srv_diff_host_rate, '^[+-]?NaN$') OR lower(t_srv_diff_host_rate) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_srv_diff_host_rate, '^[+]?Infinity$') OR lower(t_srv_diff_host_rate) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_srv_diff_host_rate, '^-Infinity$') OR lower(t_srv_diff_host_rate) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_srv_diff_host_rate, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_srv_diff_host_rate, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_srv_diff_host_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_srv_diff_host_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END) AS v_srv_diff_host_rate, (CASE WHEN t_dst_host_count IS NULL THEN NULL WHEN regexp_matches(t_dst_host_count, '^[+-]?NaN$') OR lower(t_dst_host_count) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_dst_host_count, '^[+]?Infinity$') OR lower(t_dst_host_count) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_count, '^-Infinity$') OR lower(t_dst_host_count) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_count, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_dst_host_count, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_dst_host_count, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_dst_host_count, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END) AS v_dst_host_count, (CASE WHEN t_dst_host_srv_count IS NULL THEN NULL WHEN regexp_matches(t_dst_host_srv_count, '^[+-]?NaN$') OR lower(t_dst_host_srv_count) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_dst_host_srv_count, '^[+]?Infinity$') OR lower(t_dst_host_srv_count) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_srv_count, '^-Infinity$') OR lower(t_dst_host_srv_count) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_srv_count, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_dst_host_srv_count, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_dst_host_srv_count, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_dst_host_srv_count, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END) AS v_dst_host_srv_count, (CASE WHEN t_dst_host_same_srv_rate IS NULL THEN NULL WHEN regexp_matches(t_dst_host_same_srv_rate, '^[+-]?NaN$') OR lower(t_dst_host_same_srv_rate) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_dst_host_same_srv_rate, '^[+]?Infinity$') OR lower(t_dst_host_same_srv_rate) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_same_srv_rate, '^-Infinity$') OR lower(t_dst_host_same_srv_rate) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_same_srv_rate, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_dst_host_same_srv_rate, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_dst_host_same_srv_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_dst_host_same_srv_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END) AS v_dst_host_same_srv_rate, (CASE WHEN t_dst_host_diff_srv_rate IS NULL THEN NULL WHEN regexp_matches(t_dst_host_diff_srv_rate, '^[+-]?NaN$') OR lower(t_dst_host_diff_srv_rate) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_dst_host_diff_srv_rate, '^[+]?Infinity$') OR lower(t_dst_host_diff_srv_rate) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_diff_srv_rate, '^-Infinity$') OR lower(t_dst_host_diff_srv_rate) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_diff_srv_rate, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_dst_host_diff_srv_rate, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_dst_host_diff_srv_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_dst_host_diff_srv_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END) AS v_dst_host_diff_srv_rate, (CASE WHEN t_dst_host_same_src_port_rate IS NULL THEN NULL WHEN regexp_matches(t_dst_host_same_src_port_rate, '^[+-]?NaN$') OR lower(t_dst_host_same_src_port_rate) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_dst_host_same_src_port_rate, '^[+]?Infinity$') OR lower(t_dst_host_same_src_port_rate) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_same_src_port_rate, '^-Infinity$') OR lower(t_dst_host_same_src_port_rate) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_same_src_port_rate, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_dst_host_same_src_port_rate, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_dst_host_same_src_port_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_dst_host_same_src_port_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END) AS v_dst_host_same_src_port_rate, (CASE WHEN t_dst_host_srv_diff_host_rate IS NULL THEN NULL WHEN regexp_matches(t_dst_host_srv_diff_host_rate, '^[+-]?NaN$') OR lower(t_dst_host_srv_diff_host_rate) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_dst_host_srv_diff_host_rate, '^[+]?Infinity$') OR lower(t_dst_host_srv_diff_host_rate) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_srv_diff_host_rate, '^-Infinity$') OR lower(t_dst_host_srv_diff_host_rate) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_srv_diff_host_rate, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_dst_host_srv_diff_host_rate, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_dst_host_srv_diff_host_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_dst_host_srv_diff_host_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END) AS v_dst_host_srv_diff_host_rate, (CASE WHEN t_dst_host_serror_rate IS NULL THEN NULL WHEN regexp_matches(t_dst_host_serror_rate, '^[+-]?NaN$') OR lower(t_dst_host_serror_rate) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_dst_host_serror_rate, '^[+]?Infinity$') OR lower(t_dst_host_serror_rate) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_serror_rate, '^-Infinity$') OR lower(t_dst_host_serror_rate) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_serror_rate, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_dst_host_serror_rate, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_dst_host_serror_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_dst_host_serror_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END) AS v_dst_host_serror_rate, (CASE WHEN t_dst_host_srv_serror_rate IS NULL THEN NULL WHEN regexp_matches(t_dst_host_srv_serror_rate, '^[+-]?NaN$') OR lower(t_dst_host_srv_serror_rate) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_dst_host_srv_serror_rate, '^[+]?Infinity$') OR lower(t_dst_host_srv_serror_rate) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_srv_serror_rate, '^-Infinity$') OR lower(t_dst_host_srv_serror_rate) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_srv_serror_rate, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_dst_host_srv_serror_rate, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_dst_host_srv_serror_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_dst_host_srv_serror_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END) AS v_dst_host_srv_serror_rate, (CASE WHEN t_dst_host_rerror_rate IS NULL THEN NULL WHEN regexp_matches(t_dst_host_rerror_rate, '^[+-]?NaN$') OR lower(t_dst_host_rerror_rate) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_dst_host_rerror_rate, '^[+]?Infinity$') OR lower(t_dst_host_rerror_rate) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_rerror_rate, '^-Infinity$') OR lower(t_dst_host_rerror_rate) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_rerror_rate, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_dst_host_rerror_rate, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_dst_host_rerror_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_dst_host_rerror_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END) AS v_dst_host_rerror_rate, (CASE WHEN t_dst_host_srv_rerror_rate IS NULL THEN NULL WHEN regexp_matches(t_dst_host_srv_rerror_rate, '^[+-]?NaN$') OR lower(t_dst_host_srv_rerror_rate) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_dst_host_srv_rerror_rate, '^[+]?Infinity$') OR lower(t_dst_host_srv_rerror_rate) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_srv_rerror_rate, '^-Infinity$') OR lower(t_dst_host_srv_rerror_rate) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_srv_rerror_rate, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_dst_host_srv_rerror_rate, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_dst_host_srv_rerror_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_dst_host_srv_rerror_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END) AS v_dst_host_srv_rerror_rate FROM (SELECT conn_id, label, regexp_replace("duration", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_duration, regexp_replace("src_bytes", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_src_bytes, regexp_replace("dst_bytes", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_dst_bytes, regexp_replace("land", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_land, regexp_replace("wrong_fragment", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_wrong_fragment, regexp_replace("urgent", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_urgent, regexp_replace("hot", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_hot, regexp_replace("num_failed_logins", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_num_failed_logins, regexp_replace("logged_in", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_logged_in, regexp_replace("num_compromised", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_num_compromised, regexp_replace("root_shell", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_root_shell, regexp_replace("su_attempted", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_su_attempted, regexp_replace("num_root", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_num_root, regexp_replace("num_file_creations", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_num_file_creations, regexp_replace("num_shells", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_num_shells, regexp_replace("num_access_files", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_num_access_files, regexp_replace("num_outbound_cmds", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_num_outbound_cmds, regexp_replace("is_host_login", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_is_host_login, regexp_replace("is_guest_login", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_is_guest_login, regexp_replace("count", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_count, regexp_replace("srv_count", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_srv_count, regexp_replace("serror_rate", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_serror_rate, regexp_replace("srv_serror_rate", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_srv_serror_rate, regexp_replace("rerror_rate", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_rerror_rate, regexp_replace("srv_rerror_rate", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_srv_rerror_rate, regexp_replace("same_srv_rate", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_same_srv_rate, regexp_replace("diff_srv_rate", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_diff_srv_rate, regexp_replace("srv_diff_host_rate", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_srv_diff_host_rate, regexp_replace("dst_host_count", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_dst_host_count, regexp_replace("dst_host_srv_count", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_dst_host_srv_count, regexp_replace("dst_host_same_srv_rate", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_dst_host_same_srv_rate, regexp_replace("dst_host_diff_srv_rate", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_dst_host_diff_srv_rate, regexp_replace("dst_host_same_src_port_rate", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_dst_host_same_src_port_rate, regexp_replace("dst_host_srv_diff_host_rate", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_dst_host_srv_diff_host_rate, regexp_replace("dst_host_serror_rate", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_dst_host_serror_rate, regexp_replace("dst_host_srv_serror_rate", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_dst_host_srv_serror_rate, regexp_replace("dst_host_rerror_rate", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_dst_host_rerror_rate, regexp_replace("dst_host_srv_rerror_rate", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_dst_host_srv_rerror_rate FROM conn_records)),
r AS (SELECT max(lo) FILTER (WHERE pos = 1) AS lo0, max(hi) FILTER (WHERE pos = 1) AS hi0, max(lo) FILTER (WHERE pos = 2) AS lo1, max(hi) FILTER (WHERE pos = 2) AS hi1, max(lo) FILTER (WHERE pos = 3) AS lo2, max(hi) FILTER (WHERE pos = 3) AS hi2, max(lo) FILTER (WHERE pos = 4) AS lo3, max(hi) FILTER (WHERE pos = 4) AS hi3, max(lo) FILTER (WHERE pos = 5) AS lo4, max(hi) FILTER (WHERE pos = 5) AS hi4, max(lo) FILTER (WHERE pos = 6) AS lo5, max(hi) FILTER (WHERE pos = 6) AS hi5, max(lo) FILTER (WHERE pos = 7) AS lo6, max(hi) FILTER (WHERE pos = 7) AS hi6, max(lo) FILTER (WHERE pos = 8) AS lo7, max(hi) FILTER (WHERE pos = 8) AS hi7, max(lo) FILTER (WHERE pos = 9) AS lo8, max(hi) FILTER (WHERE pos = 9) AS hi8, max(lo) FILTER (WHERE pos = 10) AS lo9, max(hi) FILTER (WHERE pos = 10) AS hi9, max(lo) FILTER (WHERE pos = 11) AS lo10, max(hi) FILTER (WHERE pos = 11) AS hi10, max(lo) FILTER (WHERE pos = 12) AS lo11, max(hi) FILTER (WHERE pos = 12) AS hi11, max(lo) FILTER (WHERE pos = 13) AS lo12, max(hi) FILTER (WHERE pos = 13) AS hi12, max(lo) FILTER (WHERE pos = 14) AS lo13, max(hi) FILTER (WHERE pos = 14) AS hi13, max(lo) FILTER (WHERE pos = 15) AS lo14, max(hi) FILTER (WHERE pos = 15) AS hi14, max(lo) FILTER (WHERE pos = 16) AS lo15, max(hi) FILTER (WHERE pos = 16) AS hi15, max(lo) FILTER (WHERE pos = 17) AS lo16, max(hi) FILTER (WHERE pos = 17) AS hi16, max(lo) FILTER (WHERE pos = 18) AS lo17, max(hi) FILTER (WHERE pos = 18) AS hi17, max(lo) FILTER (WHERE pos = 19) AS lo18, max(hi) FILTER (WHERE pos = 19) AS hi18, max(lo) FILTER (WHERE pos = 20) AS lo19, max(hi) FILTER (WHERE pos = 20) AS hi19, max(lo) FILTER (WHERE pos = 21) AS lo20, max(hi) FILTER (WHERE pos = 21) AS hi20, max(lo) FILTER (WHERE pos = 22) AS lo21, max(hi) FILTER (WHERE pos = 22) AS hi21, max(lo) FILTER (WHERE pos = 23) AS lo22, max(hi) FILTER (WHERE pos = 23) AS hi22, max(lo) FILTER (WHERE pos = 24) AS lo23, max(hi) FILTER (WHERE pos = 24) AS hi23, max(lo) FILTER (WHERE pos = 25) AS lo24, max(hi) FILTER (WHERE pos = 25) AS hi24, max(lo) FILTER (WHERE pos = 26) AS lo25, max(hi) FILTER (WHERE pos = 26) AS hi25, max(lo) FILTER (WHERE pos = 27) AS lo26, max(hi) FILTER (WHERE pos = 27) AS hi26, max(lo) FILTER (WHERE pos = 28) AS lo27, max(hi) FILTER (WHERE pos = 28) AS hi27, max(lo) FILTER (WHERE pos = 29) AS lo28, max(hi) FILTER (WHERE pos = 29) AS hi28, max(lo) FILTER (WHERE pos = 30) AS lo29, max(hi) FILTER (WHERE pos = 30) AS hi29, max(lo) FILTER (WHERE pos = 31) AS lo30, max(hi) FILTER (WHERE pos = 31) AS hi30, max(lo) FILTER (WHERE pos = 32) AS lo31, max(hi) FILTER (WHERE pos = 32) AS hi31, max(lo) FILTER (WHERE pos = 33) AS lo32, max(hi) FILTER (WHERE pos = 33) AS hi32, max(lo) FILTER (WHERE pos = 34) AS lo33, max(hi) FILTER (WHERE pos = 34) AS hi33, max(lo) FILTER (WHERE pos = 35) AS lo34, max(hi) FILTER (WHERE pos = 35) AS hi34, max(lo) FILTER (WHERE pos = 36) AS lo35, max(hi) FILTER (WHERE pos = 36) AS hi35, max(lo) FILTER (WHERE pos = 37) AS lo36, max(hi) FILTER (WHERE pos = 37) AS hi36, max(lo) FILTER (WHERE pos = 38) AS lo37, max(hi) FILTER (WHERE pos = 38) AS hi37 FROM (SELECT DISTINCT pos, lo, hi FROM detector_ranges WHERE model_id = 101)),
sc AS (SELECT conn_id, label, bucket, (CASE WHEN r.lo0 <> r.hi0 THEN (coalesce(v_duration, 0.0) - r.lo0) / (r.hi0 - r.lo0) WHEN r.lo0 = 0 THEN 0.0 ELSE 0.5 END) AS s0, (CASE WHEN r.lo1 <> r.hi1 THEN (coalesce(v_src_bytes, 0.0) - r.lo1) / (r.hi1 - r.lo1) WHEN r.lo1 = 0 THEN 0.0 ELSE 0.5 END) AS s1, (CASE WHEN r.lo2 <> r.hi2 THEN (coalesce(v_dst_bytes, 0.0) - r.lo2) / (r.hi2 - r.lo2) WHEN r.lo2 = 0 THEN 0.0 ELSE 0.5 END) AS s2, (CASE WHEN r.lo3 <> r.hi3 THEN (coalesce(v_land, 0.0) - r.lo3) / (r.hi3 - r.lo3) WHEN r.lo3 = 0 THEN 0.0 ELSE 0.5 END) AS s3, (CASE WHEN r.lo4 <> r.hi4 THEN (coalesce(v_wrong_fragment, 0.0) - r.lo4) / (r.hi4 - r.lo4) WHEN r.lo4 = 0 THEN 0.0 ELSE 0.5 END) AS s4, (CASE WHEN r.lo5 <> r.hi5 THEN (coalesce(v_urgent, 0.0) - r.lo5) / (r.hi5 - r.lo5) WHEN r.lo5 = 0 THEN 0.0 ELSE 0.5 END) AS s5, (CASE WHEN r.lo6 <> r.hi6 THEN (coalesce(v_hot, 0.0) - r.lo6) / (r.hi6 - r.lo6) WHEN r.lo6 = 0 THEN 0.0 ELSE 0.5 END) AS s6, (CASE WHEN r.lo7 <> r.hi7 THEN (coalesce(v_num_failed_logins, 0.0) - r.lo7) / (r.hi7 - r.lo7) WHEN r.lo7 = 0 THEN 0.0 ELSE 0.5 END) AS s7, (CASE WHEN r.lo8 <> r.hi8 THEN (coalesce(v_logged_in, 0.0) - r.lo8) / (r.hi8 - r.lo8) WHEN r.lo8 = 0 THEN 0.0 ELSE 0.5 END) AS s8, (CASE WHEN r.lo9 <> r.hi9 THEN (coalesce(v_num_compromised, 0.0) - r.lo9) / (r.hi9 - r.lo9) WHEN r.lo9 = 0 THEN 0.0 ELSE 0.5 END) AS s9, (CASE WHEN r.lo10 <> r.hi10 THEN (coalesce(v_root_shell, 0.0) - r.lo10) / (r.hi10 - r.lo10) WHEN r.lo10 = 0 THEN 0.0 ELSE 0.5 END) AS s10, (CASE WHEN r.lo11 <> r.hi11 THEN (coalesce(v_su_attempted, 0.0) - r.lo11) / (r.hi11 - r.lo11) WHEN r.lo11 = 0 THEN 0.0 ELSE 0.5 END) AS s11, (CASE WHEN r.lo12 <> r.hi12 THEN (coalesce(v_num_root, 0.0) - r.lo12) / (r.hi12 - r.lo12) WHEN r.lo12 = 0 THEN 0.0 ELSE 0.5 END) AS s12, (CASE WHEN r.lo13 <> r.hi13 THEN (coalesce(v_num_file_creations, 0.0) - r.lo13) / (r.hi13 - r.lo13) WHEN r.lo13 = 0 THEN 0.0 ELSE 0.5 END) AS s13, (CASE WHEN r.lo14 <> r.hi14 THEN (coalesce(v_num_shells, 0.0) - r.lo14) / (r.hi14 - r.lo14) WHEN r.lo14 = 0 THEN 0.0 ELSE 0.5 END) AS s14, (CASE WHEN r.lo15 <> r.hi15 THEN (coalesce(v_num_access_files, 0.0) - r.lo15) / (r.hi15 - r.lo15) WHEN r.lo15 = 0 THEN 0.0 ELSE 0.5 END) AS s15, (CASE WHEN r.lo16 <> r.hi16 THEN (coalesce(v_num_outbound_cmds, 0.0) - r.lo16) / (r.hi16 - r.lo16) WHEN r.lo16 = 0 THEN 0.0 ELSE 0.5 END) AS s16, (CASE WHEN r.lo17 <> r.hi17 THEN (coalesce(v_is_host_login, 0.0) - r.lo17) / (r.hi17 - r.lo17) WHEN r.lo17 = 0 THEN 0.0 ELSE 0.5 END) AS s17, (CASE WHEN r.lo18 <> r.hi18 THEN (coalesce(v_is_guest_login, 0.0) - r.lo18) / (r.hi18 - r.lo18) WHEN r.lo18 = 0 THEN 0.0 ELSE 0.5 END) AS s18, (CASE WHEN r.lo19 <> r.hi19 THEN (coalesce(v_count, 0.0) - r.lo19) / (r.hi19 - r.lo19) WHEN r.lo19 = 0 THEN 0.0 ELSE 0.5 END) AS s19, (CASE WHEN r.lo20 <> r.hi20 THEN (coalesce(v_srv_count, 0.0) - r.lo20) / (r.hi20 - r.lo20) WHEN r.lo20 = 0 THEN 0.0 ELSE 0.5 END) AS s20, (CASE WHEN r.lo21 <> r.hi21 THEN (coalesce(v_serror_rate, 0.0) - r.lo21) / (r.hi21 - r.lo21) WHEN r.lo21 = 0 THEN 0.0 ELSE 0.5 END) AS s21, (CASE WHEN r.lo22 <> r.hi22 THEN (coalesce(v_srv_serror_rate, 0.0) - r.lo22) / (r.hi22 - r.lo22) WHEN r.lo22 = 0 THEN 0.0 ELSE 0.5 END) AS s22, (CASE WHEN r.lo23 <> r.hi23 THEN (coalesce(v_rerror_rate, 0.0) - r.lo23) / (r.hi23 - r.lo23) WHEN r.lo23 = 0 THEN 0.0 ELSE 0.5 END) AS s23, (CASE WHEN r.lo24 <> r.hi24 THEN (coalesce(v_srv_rerror_rate, 0.0) - r.lo24) / (r.hi24 - r.lo24) WHEN r.lo24 = 0 THEN 0.0 ELSE 0.5 END) AS s24, (CASE WHEN r.lo25 <> r.hi25 THEN (coalesce(v_same_srv_rate, 0.0) - r.lo25) / (r.hi25 - r.lo25) WHEN r.lo25 = 0 THEN 0.0 ELSE 0.5 END) AS s25, (CASE WHEN r.lo26 <> r.hi26 THEN (coalesce(v_diff_srv_rate, 0.0) - r.lo26) / (r.hi26 - r.lo26) WHEN r.lo26 = 0 THEN 0.0 ELSE 0.5 END) AS s26, (CASE WHEN r.lo27 <> r.hi27 THEN (coalesce(v_srv_diff_host_rate, 0.0) - r.lo27) / (r.hi27 - r.lo27) WHEN r.lo27 = 0 THEN 0.0 ELSE 0.5 END) AS s27, (CASE WHEN r.lo28 <> r.hi28 THEN (coalesce(v_dst_host_count, 0.0) - r.lo28) / (r.hi28 - r.lo28) WHEN r.lo28 = 0 THEN 0.0 ELSE 0.5 END) AS s28, (CASE WHEN r.lo29 <> r.hi29 THEN (coalesce(v_dst_host_srv_count, 0.0) - r.lo29) / (r.hi29 - r.lo29) WHEN r.lo29 = 0 THEN 0.0 ELSE 0.5 END) AS s29, (CASE WHEN r.lo30 <> r.hi30 THEN (coalesce(v_dst_host_same_srv_rate, 0.0) - r.lo30) / (r.hi30 - r.lo30) WHEN r.lo30 = 0 THEN 0.0 ELSE 0.5 END) AS s30, (CASE WHEN r.lo31 <> r.hi31 THEN (coalesce(v_dst_host_diff_srv_rate, 0.0) - r.lo31) / (r.hi31 - r.lo31) WHEN r.lo31 = 0 THEN 0.0 ELSE 0.5 END) AS s31, (CASE WHEN r.lo32 <> r.hi32 THEN (coalesce(v_dst_host_same_src_port_rate, 0.0) - r.lo32) / (r.hi32 - r.lo32) WHEN r.lo32 = 0 THEN 0.0 ELSE 0.5 END) AS s32, (CASE WHEN r.lo33 <> r.hi33 THEN (coalesce(v_dst_host_srv_diff_host_rate, 0.0) - r.lo33) / (r.hi33 - r.lo33) WHEN r.lo33 = 0 THEN 0.0 ELSE 0.5 END) AS s33, (CASE WHEN r.lo34 <> r.hi34 THEN (coalesce(v_dst_host_serror_rate, 0.0) - r.lo34) / (r.hi34 - r.lo34) WHEN r.lo34 = 0 THEN 0.0 ELSE 0.5 END) AS s34, (CASE WHEN r.lo35 <> r.hi35 THEN (coalesce(v_dst_host_srv_serror_rate, 0.0) - r.lo35) / (r.hi35 - r.lo35) WHEN r.lo35 = 0 THEN 0.0 ELSE 0.5 END) AS s35, (CASE WHEN r.lo36 <> r.hi36 THEN (coalesce(v_dst_host_rerror_rate, 0.0) - r.lo36) / (r.hi36 - r.lo36) WHEN r.lo36 = 0 THEN 0.0 ELSE 0.5 END) AS s36, (CASE WHEN r.lo37 <> r.hi37 THEN (coalesce(v_dst_host_srv_rerror_rate, 0.0) - r.lo37) / (r.hi37 - r.lo37) WHEN r.lo37 = 0 THEN 0.0 ELSE 0.5 END) AS s37 FROM p CROSS JOIN r),
cents AS (SELECT DISTINCT cluster, center FROM detector_centers WHERE model_id = 101),
d AS (SELECT conn_id, c.cluster, ((((((((((((((((((((((((((((((((((((((s0 - c.center[1]) * (s0 - c.center[1]) + (s1 - c.center[2]) * (s1 - c.center[2])) + (s2 - c.center[3]) * (s2 - c.center[3])) + (s3 - c.center[4]) * (s3 - c.center[4])) + (s4 - c.center[5]) * (s4 - c.center[5])) + (s5 - c.center[6]) * (s5 - c.center[6])) + (s6 - c.center[7]) * (s6 - c.center[7])) + (s7 - c.center[8]) * (s7 - c.center[8])) + (s8 - c.center[9]) * (s8 - c.center[9])) + (s9 - c.center[10]) * (s9 - c.center[10])) + (s10 - c.center[11]) * (s10 - c.center[11])) + (s11 - c.center[12]) * (s11 - c.center[12])) + (s12 - c.center[13]) * (s12 - c.center[13])) + (s13 - c.center[14]) * (s13 - c.center[14])) + (s14 - c.center[15]) * (s14 - c.center[15])) + (s15 - c.center[16]) * (s15 - c.center[16])) + (s16 - c.center[17]) * (s16 - c.center[17])) + (s17 - c.center[18]) * (s17 - c.center[18])) + (s18 - c.center[19]) * (s18 - c.center[19])) + (s19 - c.center[20]) * (s19 - c.center[20])) + (s20 - c.center[21]) * (s20 - c.center[21])) + (s21 - c.center[22]) * (s21 - c.center[22])) + (s22 - c.center[23]) * (s22 - c.center[23])) + (s23 - c.center[24]) * (s23 - c.center[24])) + (s24 - c.center[25]) * (s24 - c.center[25])) + (s25 - c.center[26]) * (s25 - c.center[26])) + (s26 - c.center[27]) * (s26 - c.center[27])) + (s27 - c.center[28]) * (s27 - c.center[28])) + (s28 - c.center[29]) * (s28 - c.center[29])) + (s29 - c.center[30]) * (s29 - c.center[30])) + (s30 - c.center[31]) * (s30 - c.center[31])) + (s31 - c.center[32]) * (s31 - c.center[32])) + (s32 - c.center[33]) * (s32 - c.center[33])) + (s33 - c.center[34]) * (s33 - c.center[34])) + (s34 - c.center[35]) * (s34 - c.center[35])) + (s35 - c.center[36]) * (s35 - c.center[36])) + (s36 - c.center[37]) * (s36 - c.center[37])) + (s37 - c.center[38]) * (s37 - c.center[38])) AS sq FROM sc CROSS JOIN cents c),
ranked AS (SELECT *, row_number() OVER (PARTITION BY conn_id ORDER BY sq, cluster) AS rn FROM d),
nearest AS (SELECT conn_id, CASE WHEN isnan(sq) THEN NULL ELSE cluster END AS cluster,
                   CASE WHEN isnan(sq) THEN NULL ELSE sq END AS sq,
                   CASE WHEN isnan(sq) THEN NULL ELSE sqrt(sq) END AS distance
            FROM ranked WHERE rn = 1)
SELECT conn_id, cluster FROM nearest

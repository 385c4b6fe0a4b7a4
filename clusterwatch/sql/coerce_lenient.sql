-- coerce_lenient
SELECT conn_id, [coalesce((CASE WHEN t_duration IS NULL THEN NULL WHEN regexp_matches(t_duration, '^[+-]?NaN$') OR lower(t_duration) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_duration, '^[+]?Infinity$') OR lower(t_duration) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_duration, '^-Infinity$') OR lower(t_duration) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_duration, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_duration, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_duration, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_duration, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END), 0.0), coalesce((CASE WHEN t_src_bytes IS NULL THEN NULL WHEN regexp_matches(t_src_bytes, '^[+-]?NaN$') OR lower(t_src_bytes) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_src_bytes, '^[+]?Infinity$') OR lower(t_src_bytes) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_src_bytes, '^-Infinity$') OR lower(t_src_bytes) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_src_bytes, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_src_bytes, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_src_bytes, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_src_bytes, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END), 0.0), coalesce((CASE WHEN t_dst_bytes IS NULL THEN NULL WHEN regexp_matches(t_dst_bytes, '^[+-]?NaN$') OR lower(t_dst_bytes) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_dst_bytes, '^[+]?Infinity$') OR lower(t_dst_bytes) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_bytes, '^-Infinity$') OR lower(t_dst_bytes) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_bytes, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_dst_bytes, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_dst_bytes, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_dst_bytes, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END), 0.0), coalesce((CASE WHEN t_land IS NULL THEN NULL WHEN regexp_matches(t_land, '^[+-]?NaN$') OR lower(t_land) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_land, '^[+]?Infinity$') OR lower(t_land) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_land, '^-Infinity$') OR lower(t_land) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_land, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_land, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_land, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_land, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END), 0.0), coalesce((CASE WHEN t_wrong_fragment IS NULL THEN NULL WHEN regexp_matches(t_wrong_fragment, '^[+-]?NaN$') OR lower(t_wrong_fragment) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_wrong_fragment, '^[+]?Infinity$') OR lower(t_wrong_fragment) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_wrong_fragment, '^-Infinity$') OR lower(t_wrong_fragment) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_wrong_fragment, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_wrong_fragment, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_wrong_fragment, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_wrong_fragment, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END), 0.0), coalesce((CASE WHEN t_urgent IS NULL THEN NULL WHEN regexp_matches(t_urgent, '^[+-]?NaN$') OR lower(t_urgent) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_urgent, '^[+]?Infinity$') OR lower(t_urgent) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_urgent, '^-Infinity$') OR lower(t_urgent) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_urgent, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_urgent, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_urgent, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_urgent, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END), 0.0), coalesce((CASE WHEN t_hot IS NULL THEN NULL WHEN regexp_matches(t_hot, '^[+-]?NaN$') OR lower(t_hot) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_hot, '^[+]?Infinity$') OR lower(t_hot) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_hot, '^-Infinity$') OR lower(t_hot) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_hot, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_hot, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_hot, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_hot, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END), 0.0), coalesce((CASE WHEN t_num_failed_logins IS NULL THEN NULL WHEN regexp_matches(t_num_failed_logins, '^[+-]?NaN$') OR lower(t_num_failed_logins) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_num_failed_logins, '^[+]?Infinity$') OR lower(t_num_failed_logins) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_num_failed_logins, '^-Infinity$') OR lower(t_num_failed_logins) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_num_failed_logins, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_num_failed_logins, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_num_failed_logins, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_num_failed_logins, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END), 0.0), coalesce((CASE WHEN t_logged_in IS NULL THEN NULL WHEN regexp_matches(t_logged_in, '^[+-]?NaN$') OR lower(t_logged_in) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_logged_in, '^[+]?Infinity$') OR lower(t_logged_in) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_logged_in, '^-Infinity$') OR lower(t_logged_in) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_logged_in, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_logged_in, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_logged_in, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_logged_in, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END), 0.0), coalesce((CASE WHEN t_num_compromised IS NULL THEN NULL WHEN regexp_matches(t_num_compromised, '^[+-]?NaN$') OR lower(t_num_compromised) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_num_compromised, '^[+]?Infinity$') OR lower(t_num_compromised) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_num_compromised, '^-Infinity$') OR lower(t_num_compromised) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_num_compromised, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_num_compromised, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_num_compromised, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_num_compromised, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END), 0.0), coalesce((CASE WHEN t_root_shell IS NULL THEN NULL WHEN regexp_matches(t_root_shell, '^[+-]?NaN$') OR lower(t_root_shell) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_root_shell, '^[+]?Infinity$') OR lower(t_root_shell) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_root_shell, '^-Infinity$') OR lower(t_root_shell) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_root_shell, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_root_shell, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_root_shell, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_root_shell, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END), 0.0), coalesce((CASE WHEN t_su_attempted IS NULL THEN NULL WHEN regexp_matches(t_su_attempted, '^[+-]?NaN$') OR lower(t_su_attempted) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_su_attempted, '^[+]?Infinity$') OR lower(t_su_attempted) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_su_attempted, '^-Infinity$') OR lower(t_su_attempted) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_su_attempted, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_su_attempted, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_su_attempted, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_su_attempted, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END), 0.0), coalesce((CASE WHEN t_num_root IS NULL THEN NULL WHEN regexp_matches(t_num_root, '^[+-]?NaN$') OR lower(t_num_root) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_num_root, '^[+]?Infinity$') OR lower(t_num_root) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_num_root, '^-Infinity$') OR lower(t_num_root) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_num_root, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_num_root, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_num_root, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_num_root, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END), 0.0), coalesce((CASE WHEN t_num_file_creations IS NULL THEN NULL WHEN regexp_matches(t_num_file_creations, '^[+-]?NaN$') OR lower(t_num_file_creations) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_num_file_creations, '^[+]?Infinity$') OR lower(t_num_file_creations) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_num_file_creations, '^-Infinity$') OR lower(t_num_file_creations) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_num_file_creations, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_num_file_creations, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_num_file_creations, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_num_file_creations, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END), 0.0), coalesce((CASE WHEN t_num_shells IS NULL THEN NULL WHEN regexp_matches(t_num_shells, '^[+-]?NaN$') OR lower(t_num_shells) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_num_shells, '^[+]?Infinity$') OR lower(t_num_shells) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_num_shells, '^-Infinity$') OR lower(t_num_shells) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_num_shells, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_num_shells, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_num_shells, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_num_shells, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END), 0.0), coalesce((CASE WHEN t_num_access_files IS NULL THEN NULL WHEN regexp_matches(t_num_access_files, '^[+-]?NaN$') OR lower(t_num_access_files) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_num_access_files, '^[+]?Infinity$') OR lower(t_num_access_files) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_num_access_files, '^-Infinity$') OR lower(t_num_access_files) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_num_access_files, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_num_access_files, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_num_access_files, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_num_access_files, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END), 0.0), coalesce((CASE WHEN t_num_outbound_cmds IS NULL THEN NULL WHEN regexp_matches(t_num_outbound_cmds, '^[+-]?NaN$') OR lower(t_num_outbound_cmds) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_num_outbound_cmds, '^[+]?Infinity$') OR lower(t_num_outbound_cmds) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_num_outbound_cmds, '^-Infinity$') OR lower(t_num_outbound_cmds) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_num_outbound_cmds, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_num_outbound_cmds, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_num_outbound_cmds, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_num_outbound_cmds, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END), 0.0), coalesce((CASE WHEN t_is_host_login IS NULL THEN NULL WHEN regexp_matches(t_is_host_login, '^[+-]?NaN$') OR lower(t_is_host_login) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_is_host_login, '^[+]?Infinity$') OR lower(t_is_host_login) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_is_host_login, '^-Infinity$') OR lower(t_is_host_login) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_is_host_login, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_is_host_login, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_is_host_login, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_is_host_login, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END), 0.0), coalesce((CASE WHEN t_is_guest_login IS NULL THEN NULL WHEN regexp_matches(t_is_guest_login, '^[+-]?NaN$') OR lower(t_is_guest_login) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_is_guest_login, '^[+]?Infinity$') OR lower(t_is_guest_login) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_is_guest_login, '^-Infinity$') OR lower(t_is_guest_login) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_is_guest_login, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_is_guest_login, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_is_guest_login, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_is_guest_login, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END), 0.0), coalesce((CASE WHEN t_count IS NULL THEN NULL WHEN regexp_matches(t_count, '^[+-]?NaN$') OR lower(t_count) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_count, '^[+]?Infinity$') OR lower(t_count) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_count, '^-Infinity$') OR lower(t_count) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_count, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_count, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_count, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_count, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END), 0.0), coalesce((CASE WHEN t_srv_count IS NULL THEN NULL WHEN regexp_matches(t_srv_count, '^[+-]?NaN$') OR lower(t_srv_count) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_srv_count, '^[+]?Infinity$') OR lower(t_srv_count) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_srv_count, '^-Infinity$') OR lower(t_srv_count) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_srv_count, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_srv_count, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_srv_count, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_srv_count, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END), 0.0), coalesce((CASE WHEN t_serror_rate IS NULL THEN NULL WHEN regexp_matches(t_serror_rate, '^[+-]?NaN$') OR lower(t_serror_rate) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_serror_rate, '^[+]?Infinity$') OR lower(t_serror_rate) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_serror_rate, '^-Infinity$') OR lower(t_serror_rate) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_serror_rate, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_serror_rate, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_serror_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_serror_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END), 0.0), coalesce((CASE WHEN t_srv_serror_rate IS NULL THEN NULL WHEN regexp_matches(t_srv_serror_rate, '^[+-]?NaN$') OR lower(t_srv_serror_rate) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_srv_serror_rate, '^[+]?Infinity$') OR lower(t_srv_serror_rate) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_srv_serror_rate, '^-Infinity$') OR lower(t_srv_serror_rate) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_srv_serror_rate, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_srv_serror_rate, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_srv_serror_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_srv_serror_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END), 0.0), coalesce((CASE WHEN t_rerror_rate IS NULL THEN NULL WHEN regexp_matches(t_rerror_rate, '^[+-]?NaN$') OR lower(t_rerror_rate) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_rerror_rate, '^[+]?Infinity$') OR lower(t_rerror_rate) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_rerror_rate, '^-Infinity$') OR lower(t_rerror_rate) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_rerror_rate, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_rerror_rate, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_rerror_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_rerror_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END), 0.0), coalesce((CASE WHEN t_srv_rerror_rate IS NULL THEN NULL WHEN regexp_matches(t_srv_rerror_rate, '^[+-]?NaN$') OR lower(t_srv_rerror_rate) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_srv_rerror_rate, '^[+]?Infinity$') OR lower(t_srv_rerror_rate) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_srv_rerror_rate, '^-Infinity$') OR lower(t_srv_rerror_rate) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_srv_rerror_rate, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_srv_rerror_rate, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_srv_rerror_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_srv_rerror_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END), 0.0), coalesce((CASE WHEN t_same_srv_rate IS NULL THEN NULL WHEN regexp_matches(t_same_srv_rate, '^[+-]?NaN$') OR lower(t_same_srv_rate) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_same_srv_rate, '^[+]?Infinity$') OR lower(t_same_srv_rate) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_same_srv_rate, '^-Infinity$') OR lower(t_same_srv_rate) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_same_srv_rate, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_same_srv_rate, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_same_srv_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_same_srv_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END), 0.0), coalesce((CASE WHEN t_diff_srv_rate IS NULL THEN NULL WHEN regexp_matches(t_diff_srv_rate, '^[+-]?NaN$') OR lower(t_diff_srv_rate) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_diff_srv_rate, '^[+]?Infinity$') OR lower(t_diff_srv_rate) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_diff_srv_rate, '^-Infinity$') OR lower(t_diff_srv_rate) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_diff_srv_rate, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_diff_srv_rate, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_diff_srv_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_diff_srv_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END), 0.0), coalesce((CASE WHEN t_srv_diff_host_rate IS NULL THEN NULL WHEN regexp_matches(t_srv_diff_host_rate, '^[+-]?NaN$') OR lower(t_srv_diff_host_rate) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_srv_diff_host_rate, '^[+]?Infinity$') OR lower(t_srv_diff_host_rate) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_srv_diff_host_rate, '^-Infinity$') OR lower(t_srv_diff_host_rate) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_srv_diff_host_rate, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_srv_diff_host_rate, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_srv_diff_host_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_srv_diff_host_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END), 0.0), coalesce((CASE WHEN t_dst_host_count IS NULL THEN NULL WHEN regexp_matches(t_dst_host_count, '^[+-]?NaN$') OR lower(t_dst_host_count) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_dst_host_count, '^[+]?Infinity$') OR lower(t_dst_host_count) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_count, '^-Infinity$') OR lower(t_dst_host_count) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_count, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_dst_host_count, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_dst_host_count, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_dst_host_count, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END), 0.0), coalesce((CASE WHEN t_dst_host_srv_count IS NULL THEN NULL WHEN regexp_matches(t_dst_host_srv_count, '^[+-]?NaN$') OR lower(t_dst_host_srv_count) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_dst_host_srv_count, '^[+]?Infinity$') OR lower(t_dst_host_srv_count) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_srv_count, '^-Infinity$') OR lower(t_dst_host_srv_count) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_srv_count, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_dst_host_srv_count, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_dst_host_srv_count, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_dst_host_srv_count, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END), 0.0), coalesce((CASE WHEN t_dst_host_same_srv_rate IS NULL THEN NULL WHEN regexp_matches(t_dst_host_same_srv_rate, '^[+-]?NaN$') OR lower(t_dst_host_same_srv_rate) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_dst_host_same_srv_rate, '^[+]?Infinity$') OR lower(t_dst_host_same_srv_rate) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_same_srv_rate, '^-Infinity$') OR lower(t_dst_host_same_srv_rate) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_same_srv_rate, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_dst_host_same_srv_rate, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_dst_host_same_srv_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_dst_host_same_srv_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END), 0.0), coalesce((CASE WHEN t_dst_host_diff_srv_rate IS NULL THEN NULL WHEN regexp_matches(t_dst_host_diff_srv_rate, '^[+-]?NaN$') OR lower(t_dst_host_diff_srv_rate) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_dst_host_diff_srv_rate, '^[+]?Infinity$') OR lower(t_dst_host_diff_srv_rate) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_diff_srv_rate, '^-Infinity$') OR lower(t_dst_host_diff_srv_rate) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_diff_srv_rate, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_dst_host_diff_srv_rate, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_dst_host_diff_srv_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_dst_host_diff_srv_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END), 0.0), coalesce((CASE WHEN t_dst_host_same_src_port_rate IS NULL THEN NULL WHEN regexp_matches(t_dst_host_same_src_port_rate, '^[+-]?NaN$') OR lower(t_dst_host_same_src_port_rate) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_dst_host_same_src_port_rate, '^[+]?Infinity$') OR lower(t_dst_host_same_src_port_rate) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_same_src_port_rate, '^-Infinity$') OR lower(t_dst_host_same_src_port_rate) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_same_src_port_rate, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_dst_host_same_src_port_rate, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_dst_host_same_src_port_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_dst_host_same_src_port_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END), 0.0), coalesce((CASE WHEN t_dst_host_srv_diff_host_rate IS NULL THEN NULL WHEN regexp_matches(t_dst_host_srv_diff_host_rate, '^[+-]?NaN$') OR lower(t_dst_host_srv_diff_host_rate) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_dst_host_srv_diff_host_rate, '^[+]?Infinity$') OR lower(t_dst_host_srv_diff_host_rate) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_srv_diff_host_rate, '^-Infinity$') OR lower(t_dst_host_srv_diff_host_rate) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_srv_diff_host_rate, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_dst_host_srv_diff_host_rate, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_dst_host_srv_diff_host_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_dst_host_srv_diff_host_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END), 0.0), coalesce((CASE WHEN t_dst_host_serror_rate IS NULL THEN NULL WHEN regexp_matches(t_dst_host_serror_rate, '^[+-]?NaN$') OR lower(t_dst_host_serror_rate) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_dst_host_serror_rate, '^[+]?Infinity$') OR lower(t_dst_host_serror_rate) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_serror_rate, '^-Infinity$') OR lower(t_dst_host_serror_rate) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_serror_rate, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_dst_host_serror_rate, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_dst_host_serror_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_dst_host_serror_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END), 0.0), coalesce((CASE WHEN t_dst_host_srv_serror_rate IS NULL THEN NULL WHEN regexp_matches(t_dst_host_srv_serror_rate, '^[+-]?NaN$') OR lower(t_dst_host_srv_serror_rate) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_dst_host_srv_serror_rate, '^[+]?Infinity$') OR lower(t_dst_host_srv_serror_rate) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_srv_serror_rate, '^-Infinity$') OR lower(t_dst_host_srv_serror_rate) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_srv_serror_rate, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_dst_host_srv_serror_rate, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_dst_host_srv_serror_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_dst_host_srv_serror_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END), 0.0), coalesce((CASE WHEN t_dst_host_rerror_rate IS NULL THEN NULL WHEN regexp_matches(t_dst_host_rerror_rate, '^[+-]?NaN$') OR lower(t_dst_host_rerror_rate) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_dst_host_rerror_rate, '^[+]?Infinity$') OR lower(t_dst_host_rerror_rate) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_rerror_rate, '^-Infinity$') OR lower(t_dst_host_rerror_rate) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_rerror_rate, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_dst_host_rerror_rate, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_dst_host_rerror_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_dst_host_rerror_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END), 0.0), coalesce((CASE WHEN t_dst_host_srv_rerror_rate IS NULL THEN NULL WHEN regexp_matches(t_dst_host_srv_rerror_rate, '^[+-]?NaN$') OR lower(t_dst_host_srv_rerror_rate) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(t_dst_host_srv_rerror_rate, '^[+]?Infinity$') OR lower(t_dst_host_srv_rerror_rate) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_srv_rerror_rate, '^-Infinity$') OR lower(t_dst_host_srv_rerror_rate) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_matches(t_dst_host_srv_rerror_rate, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$') THEN TRY_CAST(regexp_replace(t_dst_host_srv_rerror_rate, '[fFdD]$', '') AS DOUBLE) WHEN regexp_matches(t_dst_host_srv_rerror_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$') THEN list_transform([regexp_extract(t_dst_host_srv_rerror_rate, '^([+-]?)0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$', ['s', 'i', 'f', 'e'])], lambda g: CASE WHEN length(g.i || g.f) > 0 THEN (CASE WHEN g.s = '-' THEN -1.0 ELSE 1.0 END) * CAST(CAST('0x0' || g.i || g.f AS HUGEINT) AS DOUBLE) / pow(16.0, length(g.f)) * pow(2.0, CAST(g.e AS INTEGER)) END)[1] ELSE NULL END), 0.0)] AS features FROM (SELECT conn_id, regexp_replace("duration", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_duration, regexp_replace("src_bytes", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_src_bytes, regexp_replace("dst_bytes", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_dst_bytes, regexp_replace("land", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_land, regexp_replace("wrong_fragment", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_wrong_fragment, regexp_replace("urgent", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_urgent, regexp_replace("hot", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_hot, regexp_replace("num_failed_logins", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_num_failed_logins, regexp_replace("logged_in", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_logged_in, regexp_replace("num_compromised", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_num_compromised, regexp_replace("root_shell", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_root_shell, regexp_replace("su_attempted", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_su_attempted, regexp_replace("num_root", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_num_root, regexp_replace("num_file_creations", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_num_file_creations, regexp_replace("num_shells", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_num_shells, regexp_replace("num_access_files", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_num_access_files, regexp_replace("num_outbound_cmds", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_num_outbound_cmds, regexp_replace("is_host_login", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_is_host_login, regexp_replace("is_guest_login", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_is_guest_login, regexp_replace("count", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_count, regexp_replace("srv_count", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_srv_count, regexp_replace("serror_rate", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_serror_rate, regexp_replace("srv_serror_rate", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_srv_serror_rate, regexp_replace("rerror_rate", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_rerror_rate, regexp_replace("srv_rerror_rate", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_srv_rerror_rate, regexp_replace("same_srv_rate", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_same_srv_rate, regexp_replace("diff_srv_rate", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_diff_srv_rate, regexp_replace("srv_diff_host_rate", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_srv_diff_host_rate, regexp_replace("dst_host_count", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_dst_host_count, regexp_replace("dst_host_srv_count", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_dst_host_srv_count, regexp_replace("dst_host_same_srv_rate", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_dst_host_same_srv_rate, regexp_replace("dst_host_diff_srv_rate", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_dst_host_diff_srv_rate, regexp_replace("dst_host_same_src_port_rate", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_dst_host_same_src_port_rate, regexp_replace("dst_host_srv_diff_host_rate", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_dst_host_srv_diff_host_rate, regexp_replace("dst_host_serror_rate", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_dst_host_serror_rate, regexp_replace("dst_host_srv_serror_rate", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_dst_host_srv_serror_rate, regexp_replace("dst_host_rerror_rate", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_dst_host_rerror_rate, regexp_replace("dst_host_srv_rerror_rate", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_dst_host_srv_rerror_rate FROM conn_records)

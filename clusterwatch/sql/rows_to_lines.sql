-- rows_to_lines
SELECT conn_id, concat_ws(',', coalesce(CAST("duration" AS VARCHAR), 'null'), coalesce(CAST("protocol_type" AS VARCHAR), 'null'), coalesce(CAST("service" AS VARCHAR), 'null'), coalesce(CAST("flag" AS VARCHAR), 'null'), coalesce(CAST("src_bytes" AS VARCHAR), 'null'), coalesce(CAST("dst_bytes" AS VARCHAR), 'null'), coalesce(CAST("land" AS VARCHAR), 'null'), coalesce(CAST("wrong_fragment" AS VARCHAR), 'null'), coalesce(CAST("urgent" AS VARCHAR), 'null'), coalesce(CAST("hot" AS VARCHAR), 'null'), coalesce(CAST("num_failed_logins" AS VARCHAR), 'null'), coalesce(CAST("logged_in" AS VARCHAR), 'null'), coalesce(CAST("num_compromised" AS VARCHAR), 'null'), coalesce(CAST("root_shell" AS VARCHAR), 'null'), coalesce(CAST("su_attempted" AS VARCHAR), 'null'), coalesce(CAST("num_root" AS VARCHAR), 'null'), coalesce(CAST("num_file_creations" AS VARCHAR), 'null'), coalesce(CAST("num_shells" AS VARCHAR), 'null'), coalesce(CAST("num_access_files" AS VARCHAR), 'null'), coalesce(CAST("num_outbound_cmds" AS VARCHAR), 'null'), coalesce(CAST("is_host_login" AS VARCHAR), 'null'), coalesce(CAST("is_guest_login" AS VARCHAR), 'null'), coalesce(CAST("count" AS VARCHAR), 'null'), coalesce(CAST("srv_count" AS VARCHAR), 'null'), coalesce(CAST("serror_rate" AS VARCHAR), 'null'), coalesce(CAST("srv_serror_rate" AS VARCHAR), 'null'), coalesce(CAST("rerror_rate" AS VARCHAR), 'null'), coalesce(CAST("srv_rerror_rate" AS VARCHAR), 'null'), coalesce(CAST("same_srv_rate" AS VARCHAR), 'null'), coalesce(CAST("diff_srv_rate" AS VARCHAR), 'null'), coalesce(CAST("srv_diff_host_rate" AS VARCHAR), 'null'), coalesce(CAST("dst_host_count" AS VARCHAR), 'null'), coalesce(CAST("dst_host_srv_count" AS VARCHAR), 'null'), coalesce(CAST("dst_host_same_srv_rate" AS VARCHAR), 'null'), coalesce(CAST("dst_host_diff_srv_rate" AS VARCHAR), 'null'), coalesce(CAST("dst_host_same_src_port_rate" AS VARCHAR), 'null'), coalesce(CAST("dst_host_srv_diff_host_rate" AS VARCHAR), 'null'), coalesce(CAST("dst_host_serror_rate" AS VARCHAR), 'null'), coalesce(CAST("dst_host_srv_serror_rate" AS VARCHAR), 'null'), coalesce(CAST("dst_host_rerror_rate" AS VARCHAR), 'null'), coalesce(CAST("dst_host_srv_rerror_rate" AS VARCHAR), 'null'), coalesce(CAST("label" AS VARCHAR), 'null')) AS line FROM conn_records

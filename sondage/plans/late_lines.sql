-- late_lines
SELECT DISTINCT seq, form_id, CAST(id_du_formulaire AS BIGINT) AS id,
  strptime(date_de_modification, '%Y-%m-%d %H:%M:%S') AS updated_at, exported_at,
  epoch_us(exported_at - strptime(date_de_modification, '%Y-%m-%d %H:%M:%S')) / 3600000000.0 AS lag_hours
FROM submission_export
WHERE NOT is_deleted AND export_mode = 'incremental'
  AND strptime(date_de_modification, '%Y-%m-%d %H:%M:%S') < CAST(CAST(exported_at AS DATE) - INTERVAL 1 DAY AS TIMESTAMP)

-- high_watermark
WITH lines AS (
  SELECT form_id, seq, is_deleted, CAST(id_du_formulaire AS BIGINT) AS id,
    strptime(date_de_modification, '%Y-%m-%d %H:%M:%S') AS updated_at
  FROM submission_export WHERE exported_at < TIMESTAMP '2024-04-20 00:00:00'
), target AS (
  SELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
)
SELECT f.form_id, max(t.updated_at) AS cursor, CAST(max(t.updated_at) AS DATE) AS cursor_day
FROM (SELECT DISTINCT form_id FROM lines) f LEFT JOIN target t ON t.form_id = f.form_id AND NOT t.is_deleted
GROUP BY f.form_id

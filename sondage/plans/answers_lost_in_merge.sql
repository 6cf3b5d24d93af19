-- answers_lost_in_merge
WITH latest AS (
  SELECT * FROM submission_export
  QUALIFY row_number() OVER (PARTITION BY form_id, CAST(id_du_formulaire AS BIGINT) ORDER BY seq DESC) = 1
), answers AS (
  UNPIVOT (SELECT * FROM latest WHERE NOT coalesce(is_deleted, false)) ON
    consent_a1, location_a1, spend_a1, spend_b2, hh_size_a1, hh_size_b2, age_a1, water_source_a1, water_source_c3,
    decision_maker_b2, distance_km_a1, distance_km_b2, assets_a1, comments_a1
  INTO NAME source_column VALUE answer
), asked AS (
  SELECT DISTINCT form_id, regexp_extract(name, '^(.*)_[^_]*$', 1) AS variable FROM form_fields
  WHERE type LIKE 'select%' OR type IN ('calculate', 'integer', 'text', 'decimal')
), ranked AS (
  SELECT a.form_id, CAST(a.id_du_formulaire AS BIGINT) AS id, q.variable, a.source_column, a.answer,
    first_value(a.source_column) OVER w AS kept_column, first_value(a.answer) OVER w AS kept_answer
  FROM answers a
  JOIN asked q ON q.form_id = a.form_id AND q.variable = regexp_extract(a.source_column, '^(.*)_[^_]*$', 1)
  JOIN information_schema.columns c ON c.table_name = 'submission_export' AND c.column_name = a.source_column
  WHERE a.answer <> ''
  WINDOW w AS (PARTITION BY a.form_id, CAST(a.id_du_formulaire AS BIGINT), q.variable ORDER BY c.ordinal_position)
)
SELECT form_id, id, source_column AS lost_column, variable, answer AS lost_answer, kept_column, kept_answer
FROM ranked WHERE source_column <> kept_column AND answer <> kept_answer

-- duplicate_question_groups
WITH cols AS (
  SELECT column_name AS source_column, ordinal_position AS pos, regexp_extract(column_name, '^(.*)_[^_]*$', 1) AS base
  FROM information_schema.columns
  WHERE table_name = 'submission_export' AND column_name NOT IN ('seq', 'form_id', 'is_deleted', 'export_mode', 'exported_at')
), questions AS (
  SELECT DISTINCT form_id, regexp_extract(name, '^(.*)_[^_]*$', 1) AS base FROM form_fields
  WHERE type LIKE 'select%' OR type IN ('calculate', 'integer', 'text', 'decimal')
)
SELECT q.form_id, c.source_column, c.base AS variable,
  CAST(row_number() OVER (PARTITION BY q.form_id, c.base ORDER BY c.pos) AS INTEGER) AS priority
FROM questions q JOIN cols c ON c.base = q.base WHERE c.base <> ''

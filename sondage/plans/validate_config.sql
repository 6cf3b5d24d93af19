-- validate_config
WITH split_vars AS (
  SELECT * FROM (VALUES ('spend'), ('water_source'), ('hh_size'), ('assets_phone'), ('distance_km'),
    ('decision_maker'), ('age')) AS t(variable)
), levels AS (
  SELECT * FROM (VALUES ('water_source', 'borehole'), ('water_source', 'piped'), ('water_source', 'surface'),
    ('water_source', 'vendor'), ('water_source', 'well'), ('decision_maker', 'joint'), ('decision_maker', 'other'),
    ('decision_maker', 'self'), ('decision_maker', 'spouse')) AS t(variable, value)
), multi AS (
  SELECT q.variable || '_' || c.value AS variable FROM config_questions q JOIN config_choices c ON c.variable = q.variable
  WHERE q.type = 'select_multiple'
), select_questions AS (
  SELECT variable, type FROM config_questions WHERE type IN ('select_one', 'select_multiple')
    AND variable IN ('location', 'screen_location', 'consent', 'water_source', 'decision_maker', 'assets')
), cells AS (
  SELECT 'location' AS variable, location AS value FROM respondents
  UNION ALL SELECT 'screen_location', screen_location FROM respondents
  UNION ALL SELECT 'consent', consent FROM respondents
  UNION ALL SELECT 'water_source', water_source FROM respondents
  UNION ALL SELECT 'decision_maker', decision_maker FROM respondents
  UNION ALL SELECT 'assets', token FROM (
    SELECT DISTINCT rowid_, token FROM (
      SELECT row_number() OVER () AS rowid_, unnest(string_split_regex(assets, '\s+')) AS token FROM respondents
    ) WHERE token <> ''
  )
)
SELECT DISTINCT 'variable_without_question' AS "check", variable, CAST(NULL AS VARCHAR) AS value, CAST(NULL AS BIGINT) AS n_rows
FROM split_vars WHERE variable NOT IN (SELECT variable FROM config_questions) AND variable NOT IN (SELECT variable FROM multi)
UNION ALL
SELECT DISTINCT 'level_without_choice', variable, value, CAST(NULL AS BIGINT) FROM levels
WHERE (variable, value) NOT IN (SELECT (variable, value) FROM config_choices)
UNION ALL
SELECT 'answer_outside_choices', c.variable, c.value, count(*) FROM cells c
WHERE c.value IS NOT NULL AND c.variable IN (SELECT variable FROM select_questions)
  AND (c.variable, c.value) NOT IN (SELECT (variable, value) FROM config_choices)
GROUP BY c.variable, c.value

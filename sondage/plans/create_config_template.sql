-- create_config_template
WITH cells AS (
  SELECT 'age' AS variable, CAST(age AS VARCHAR) AS value FROM respondents
  UNION ALL SELECT 'assets', assets FROM respondents
  UNION ALL SELECT 'decision_maker', decision_maker FROM respondents
  UNION ALL SELECT 'distance_km', CASE WHEN NOT isnan(distance_km) THEN CAST(distance_km AS VARCHAR) END FROM respondents
  UNION ALL SELECT 'hh_size', CAST(hh_size AS VARCHAR) FROM respondents
  UNION ALL SELECT 'spend', CASE WHEN NOT isnan(spend) THEN CAST(spend AS VARCHAR) END FROM respondents
  UNION ALL SELECT 'water_source', water_source FROM respondents
), vars AS (
  SELECT * FROM (VALUES ('age'), ('assets'), ('decision_maker'), ('distance_km'), ('hh_size'), ('spend'), ('water_source')) AS t(variable)
), distinct_cells AS (
  SELECT variable, value, count(*) AS n FROM cells WHERE value IS NOT NULL GROUP BY ALL
), types AS (
  SELECT v.variable,
    CASE WHEN s.levels IS NULL THEN 'text' WHEN s.whole THEN 'integer' WHEN s.numeric THEN 'decimal'
         WHEN s.levels <= 50 THEN 'select_one' ELSE 'text' END AS type
  FROM vars v LEFT JOIN (
    SELECT variable, bool_and(regexp_full_match(value, '[+-]?[0-9]+(\.0+)?')) AS whole,
      bool_and(regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS numeric,
      count(*) AS levels
    FROM distinct_cells GROUP BY variable
  ) s USING (variable)
)
SELECT 'questions' AS sheet, variable, type, CAST(NULL AS VARCHAR) AS stratum, CAST(NULL AS VARCHAR) AS value, CAST(NULL AS BIGINT) AS n FROM types
UNION ALL
SELECT 'choices', d.variable, NULL, NULL, d.value, d.n FROM distinct_cells d JOIN types t USING (variable) WHERE t.type = 'select_one'
UNION ALL
SELECT 'segments', NULL, NULL, stratum, segment, NULL FROM (VALUES ('urban', 'U1'), ('urban', 'U2'), ('urban', 'U3'),
  ('urban', 'U4'), ('rural', 'R1'), ('rural', 'R2'), ('rural', 'R3')) AS t(stratum, segment)

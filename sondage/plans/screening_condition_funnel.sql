-- screening_condition_funnel
WITH once AS (SELECT DISTINCT ON (respondent_id) * FROM respondents), tested AS (
  SELECT consent = 'yes' AS a,
    list_contains(regexp_split_to_array(assets, '\s+'), 'phone') OR list_contains(regexp_split_to_array(assets, '\s+'), 'radio') AS b,
    NOT list_contains(regexp_split_to_array(water_source, '\s+'), 'piped') AND CASE WHEN NOT isnan(distance_km) THEN distance_km END >= 5 AS c
  FROM once
)
SELECT 1 AS step, count(*) FILTER (a) AS n_pass, count(*) FILTER (a IS NULL) AS n_unknown, count(*) FILTER (a) AS n_remaining FROM tested
UNION ALL SELECT 2, count(*) FILTER (b), count(*) FILTER (b IS NULL), count(*) FILTER (a AND b) FROM tested
UNION ALL SELECT 3, count(*) FILTER (c), count(*) FILTER (c IS NULL), count(*) FILTER (a AND b AND c) FROM tested

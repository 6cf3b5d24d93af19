-- respondent_quality_flags
WITH answers AS (
  SELECT *, list_contains(string_split_regex(assets, '\s+'), 'phone') AS has_phone FROM respondents
), routed AS (
  SELECT *,
    CASE
      WHEN location = 'urban' THEN
        CASE WHEN spend IS NULL OR isnan(spend) THEN 11
             WHEN spend < 120000 THEN
               CASE WHEN water_source IS NULL THEN 21
                    WHEN water_source IN ('borehole', 'surface', 'well') THEN
                      CASE WHEN hh_size IS NULL THEN 41 WHEN hh_size < 5.5 THEN 80 ELSE 90 END
                    WHEN water_source = 'piped' THEN 50
                    ELSE 22 END
             ELSE
               CASE WHEN assets IS NULL THEN 31
                    WHEN has_phone THEN CASE WHEN spend < 400000 THEN 120 ELSE 130 END
                    ELSE 70 END
        END
      WHEN location = 'rural' THEN
        CASE WHEN distance_km IS NULL OR isnan(distance_km) THEN 11
             WHEN distance_km >= 5 THEN
               CASE WHEN decision_maker IS NULL THEN 21
                    WHEN decision_maker = 'joint' THEN 40
                    WHEN decision_maker IN ('self', 'spouse') THEN
                      CASE WHEN age IS NULL THEN 51 WHEN age < 35.5 THEN 100 ELSE 110 END
                    ELSE 22 END
             ELSE
               CASE WHEN spend IS NULL OR isnan(spend) THEN 31
                    WHEN spend < 60000 THEN 60
                    ELSE
                      CASE WHEN water_source IS NULL THEN 71
                           WHEN water_source IN ('piped', 'vendor') THEN 140
                           WHEN water_source IN ('borehole', 'surface', 'well') THEN 150
                           ELSE 72 END
               END
        END
    END AS code
  FROM answers
), scored AS (
  SELECT *, code // 10 AS node_id,
    CASE WHEN code IS NULL THEN 'no_model' WHEN code % 10 = 0 THEN 'leaf'
         WHEN code % 10 = 1 THEN 'missing' ELSE 'deadend' END AS route_status
  FROM routed
), nodes AS (
  SELECT * FROM (VALUES
    ('urban', 1, 'U1', 445, 1380, 'spend', 1, 1, 'spend'),
    ('urban', 2, 'U1', 370, 780, 'water_source', 2, 2, 'spend,water_source'),
    ('urban', 3, 'U3', 245, 600, 'assets_phone', 2, 2, 'spend,assets'),
    ('urban', 4, 'U1', 310, 530, 'hh_size', 3, 3, 'spend,water_source,hh_size'),
    ('urban', 5, 'U2', 140, 250, NULL, 2, 2, 'spend,water_source'),
    ('urban', 6, 'U3', 215, 450, 'spend', 3, 2, 'spend,assets'),
    ('urban', 7, 'U1', 50, 150, NULL, 2, 2, 'spend,assets'),
    ('urban', 8, 'U1', 220, 300, NULL, 3, 3, 'spend,water_source,hh_size'),
    ('urban', 9, 'U2', 110, 230, NULL, 3, 3, 'spend,water_source,hh_size'),
    ('urban', 12, 'U3', 170, 250, NULL, 3, 2, 'spend,assets'),
    ('urban', 13, 'U4', 140, 200, NULL, 3, 2, 'spend,assets'),
    ('rural', 1, 'R1', 395, 950, 'distance_km', 1, 1, 'distance_km'),
    ('rural', 2, 'R1', 220, 500, 'decision_maker', 2, 2, 'distance_km,decision_maker'),
    ('rural', 3, 'R1', 175, 450, 'spend', 2, 2, 'distance_km,spend'),
    ('rural', 4, 'R1', 150, 200, NULL, 2, 2, 'distance_km,decision_maker'),
    ('rural', 5, 'R2', 130, 300, 'age', 3, 3, 'distance_km,decision_maker,age'),
    ('rural', 6, 'R1', 120, 200, NULL, 2, 2, 'distance_km,spend'),
    ('rural', 7, 'R3', 130, 250, 'water_source', 3, 3, 'distance_km,spend,water_source'),
    ('rural', 10, 'R2', 90, 150, NULL, 3, 3, 'distance_km,decision_maker,age'),
    ('rural', 11, 'R3', 80, 150, NULL, 3, 3, 'distance_km,decision_maker,age'),
    ('rural', 14, 'R3', 100, 150, NULL, 3, 3, 'distance_km,spend,water_source'),
    ('rural', 15, 'R1', 35, 100, NULL, 3, 3, 'distance_km,spend,water_source')
  ) AS t(stratum, node_id, majority, max_count, n_total, split_variable, n_asked, n_questions, path_questions)
), typed AS (
  SELECT s.*, n.majority, n.max_count, n.n_total, n.split_variable, n.n_asked, n.n_questions, n.path_questions,
    CASE WHEN s.route_status IN ('leaf', 'deadend') THEN n.majority END AS segment
  FROM scored s LEFT JOIN nodes n ON n.stratum = s.location AND n.node_id = s.node_id
)
, choice AS (SELECT DISTINCT variable, value FROM config_choices),
select_q AS (SELECT variable, type FROM config_questions WHERE type IN ('select_one', 'select_multiple')),
required AS (SELECT variable FROM config_questions WHERE type IN ('integer', 'decimal', 'select_one', 'text')),
numbered AS (
  SELECT *, row_number() OVER () AS rowid_ FROM typed
), flags AS (
  SELECT n.*,
    (SELECT count(*) FROM (SELECT 'location' AS v, n.location AS a UNION ALL SELECT 'screen_location', n.screen_location
       UNION ALL SELECT 'consent', n.consent UNION ALL SELECT 'water_source', n.water_source
       UNION ALL SELECT 'decision_maker', n.decision_maker) x
     WHERE x.a IS NOT NULL AND x.v IN (SELECT variable FROM select_q)
       AND NOT EXISTS (SELECT 1 FROM choice c WHERE c.variable = x.v AND c.value = x.a))
    + (SELECT count(DISTINCT t) FROM unnest(string_split_regex(n.assets, '\s+')) AS u(t)
       WHERE t <> '' AND 'assets' IN (SELECT variable FROM select_q)
         AND NOT EXISTS (SELECT 1 FROM choice c WHERE c.variable = 'assets' AND c.value = t)) AS n_outside,
    string_split(coalesce(n.path_questions, ''), ',') AS q
  FROM numbered n
)
SELECT respondent_id, location AS stratum, route_status, CAST(n_outside AS INTEGER) AS n_outside_choices,
  CAST(route_status = 'deadend' AS INTEGER) AS unavailable,
  CAST(route_status = 'missing' AND split_variable IN (SELECT variable FROM required) AS INTEGER) AS missing_required,
  CAST((spend IS NOT NULL AND NOT list_contains(q, 'spend'))::INT + (hh_size IS NOT NULL AND NOT list_contains(q, 'hh_size'))::INT
     + (age IS NOT NULL AND NOT list_contains(q, 'age'))::INT + (water_source IS NOT NULL AND NOT list_contains(q, 'water_source'))::INT
     + (decision_maker IS NOT NULL AND NOT list_contains(q, 'decision_maker'))::INT
     + (distance_km IS NOT NULL AND NOT list_contains(q, 'distance_km'))::INT
     + (assets IS NOT NULL AND NOT list_contains(q, 'assets'))::INT AS INTEGER) AS n_off_path
FROM flags

-- score_single_model
WITH routed AS (SELECT respondent_id, CASE WHEN spend IS NULL OR isnan(spend) THEN 11
         WHEN spend < 90000 THEN 20
         ELSE CASE WHEN water_source IS NULL THEN 31
                   WHEN water_source IN ('borehole', 'piped') THEN 60
                   WHEN water_source IN ('surface', 'vendor') THEN 70
                   ELSE 32 END END AS code FROM respondents)
SELECT respondent_id, 'all' AS stratum, code // 10 AS node_id,
  CASE code % 10 WHEN 0 THEN 'leaf' WHEN 1 THEN 'missing' ELSE 'deadend' END AS route_status,
  CASE WHEN code % 10 = 1 THEN NULL ELSE CASE code // 10 WHEN 2 THEN 'S1' WHEN 6 THEN 'S2' WHEN 7 THEN 'S3' WHEN 3 THEN 'S3' END END AS segment
FROM routed

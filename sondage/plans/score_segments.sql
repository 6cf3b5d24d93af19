-- score_segments
WITH answers AS (
  SELECT *, list_contains(string_split_regex(assets, '\s+'), 'phone') AS has_phone FROM respondents
), routed AS (
  SELECT respondent_id,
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
    END AS code
  FROM answers
)
SELECT respondent_id, code // 10 AS node_id,
  CASE code % 10 WHEN 0 THEN 'leaf' WHEN 1 THEN 'missing' ELSE 'deadend' END AS route_status,
  CASE WHEN code % 10 = 0 THEN CASE code // 10 WHEN 5 THEN 'U2' WHEN 7 THEN 'U1' WHEN 8 THEN 'U1'
    WHEN 9 THEN 'U2' WHEN 12 THEN 'U3' WHEN 13 THEN 'U4' END END AS segment
FROM routed

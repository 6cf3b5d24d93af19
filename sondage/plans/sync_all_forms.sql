-- sync_all_forms
WITH src AS (
  SELECT *,
    trim(coalesce(nullif(spend_a1, ''), nullif(spend_b2, ''))) AS spend_txt,
    trim(coalesce(nullif(hh_size_a1, ''), nullif(hh_size_b2, ''))) AS hh_size_txt,
    trim(nullif(age_a1, '')) AS age_txt,
    trim(coalesce(nullif(distance_km_a1, ''), nullif(distance_km_b2, ''))) AS distance_txt
  FROM submission_export
), c AS (
  SELECT seq, form_id, is_deleted, export_mode, exported_at,
    CAST(nullif(id_du_formulaire, '') AS BIGINT) AS id_du_formulaire,
    nullif(version_du_formulaire, '') AS version_du_formulaire,
    strptime(nullif(date_de_creation, ''), '%Y-%m-%d %H:%M:%S') AS date_de_creation,
    strptime(nullif(date_de_modification, ''), '%Y-%m-%d %H:%M:%S') AS date_de_modification,
    nullif(cree_par, '') AS cree_par,
    CAST(nullif(latitude, '') AS DOUBLE) AS latitude, CAST(nullif(longitude, '') AS DOUBLE) AS longitude,
    CAST(nullif(altitude, '') AS DOUBLE) AS altitude, CAST(nullif(precision, '') AS DOUBLE) AS precision,
    nullif(visit_date_a1, '') AS visit_date_a1, nullif(gps_a1, '') AS gps_a1,
    nullif(remarque_enqueteur, '') AS remarque_enqueteur,
    nullif(consent_a1, '') AS consent, nullif(location_a1, '') AS location,
    CASE WHEN regexp_full_match(spend_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(spend_txt AS DOUBLE) END AS spend,
    CASE WHEN regexp_full_match(hh_size_txt, '[+-]?[0-9]+') THEN CAST(hh_size_txt AS BIGINT) END AS hh_size,
    CASE WHEN regexp_full_match(age_txt, '[+-]?[0-9]+') THEN CAST(age_txt AS BIGINT) END AS age,
    coalesce(nullif(water_source_a1, ''), nullif(water_source_c3, '')) AS water_source,
    CASE WHEN form_id IN (SELECT form_id FROM form_fields WHERE name = 'decision_maker_b2') THEN nullif(decision_maker_b2, '') END AS decision_maker,
    CASE WHEN form_id NOT IN (SELECT form_id FROM form_fields WHERE name = 'decision_maker_b2') THEN nullif(decision_maker_b2, '') END AS decision_maker_b2,
    CASE WHEN regexp_full_match(distance_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(distance_txt AS DOUBLE) END AS distance_km,
    nullif(assets_a1, '') AS assets, CASE WHEN form_id IN (SELECT form_id FROM form_fields WHERE name = 'comments_a1' AND (type LIKE 'select%' OR type IN ('calculate', 'integer', 'text', 'decimal'))) THEN nullif(comments_a1, '') END AS comments
  FROM src
), cleaned AS (
  SELECT *, date_de_creation AS created_at, date_de_modification AS updated_at, cree_par AS created_by,
    id_du_formulaire AS id, version_du_formulaire AS form_version
  FROM c
)
, last_full AS (
  SELECT form_id, max(exported_at) AS t FROM cleaned WHERE export_mode = 'full' GROUP BY form_id
), replayed AS (
  SELECT c.* FROM cleaned c LEFT JOIN last_full l USING (form_id)
  WHERE (l.t IS NULL OR c.exported_at >= l.t) AND NOT (c.export_mode = 'full' AND c.is_deleted)
), last_pull AS (
  SELECT id, max(exported_at) AS pulled FROM replayed GROUP BY id
), decided AS (
  SELECT r.* FROM replayed r JOIN last_pull l ON r.id = l.id AND r.exported_at = l.pulled
), removed AS (
  SELECT DISTINCT id FROM decided WHERE is_deleted
)
SELECT form_id, decision_maker_b2, * EXCLUDE (form_id, decision_maker_b2, seq, is_deleted, export_mode, exported_at) FROM decided
WHERE NOT is_deleted AND id NOT IN (SELECT id FROM removed)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1

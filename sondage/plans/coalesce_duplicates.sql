-- coalesce_duplicates
SELECT seq, form_id, is_deleted, export_mode, exported_at, id_du_formulaire, version_du_formulaire,
  date_de_creation, date_de_modification, cree_par, latitude, longitude, altitude, precision,
  visit_date_a1, gps_a1, segment_note_c3, remarque_enqueteur,
  nullif(consent_a1, '') AS consent, nullif(location_a1, '') AS location,
  coalesce(nullif(spend_a1, ''), nullif(spend_b2, '')) AS spend,
  coalesce(nullif(hh_size_a1, ''), nullif(hh_size_b2, '')) AS hh_size, nullif(age_a1, '') AS age,
  coalesce(nullif(water_source_a1, ''), nullif(water_source_c3, '')) AS water_source,
  nullif(decision_maker_b2, '') AS decision_maker,
  coalesce(nullif(distance_km_a1, ''), nullif(distance_km_b2, '')) AS distance_km,
  nullif(assets_a1, '') AS assets, nullif(comments_a1, '') AS comments
FROM submission_export WHERE form_id = 4821

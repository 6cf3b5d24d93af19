-- cast_standard
SELECT seq, CAST(nullif(id_du_formulaire, '') AS BIGINT) AS id_du_formulaire,
  strptime(nullif(date_de_creation, ''), '%Y-%m-%d %H:%M:%S') AS date_de_creation,
  strptime(nullif(date_de_modification, ''), '%Y-%m-%d %H:%M:%S') AS date_de_modification,
  CAST(nullif(latitude, '') AS DOUBLE) AS latitude, CAST(nullif(longitude, '') AS DOUBLE) AS longitude,
  CAST(nullif(altitude, '') AS DOUBLE) AS altitude, CAST(nullif(precision, '') AS DOUBLE) AS precision
FROM submission_export

-- canonical_aliases
WITH p AS (
  SELECT seq, CAST(nullif(id_du_formulaire, '') AS BIGINT) AS id_du_formulaire, version_du_formulaire,
    strptime(nullif(date_de_creation, ''), '%Y-%m-%d %H:%M:%S') AS date_de_creation,
    strptime(nullif(date_de_modification, ''), '%Y-%m-%d %H:%M:%S') AS date_de_modification, cree_par
  FROM submission_export
)
SELECT *, date_de_creation AS created_at, date_de_modification AS updated_at, cree_par AS created_by,
  id_du_formulaire AS id, version_du_formulaire AS form_version
FROM p

-- model_file_selection
WITH f AS (
  SELECT doc_id, version, file_name,
    CASE WHEN suffix(file_name, 'cart.json') AND NOT contains(file_name, 'urban') AND NOT contains(file_name, 'rural') THEN 'all'
         WHEN suffix(file_name, 'cart_urban.json') THEN 'urban'
         WHEN suffix(file_name, 'cart_rural.json') THEN 'rural' END AS stratum
  FROM cart_documents
), v AS (
  SELECT version, count(*) FILTER (WHERE stratum = 'all') AS n_all, count(*) FILTER (WHERE stratum = 'urban') AS n_urban,
    count(*) FILTER (WHERE stratum = 'rural') AS n_rural
  FROM f GROUP BY version
)
SELECT f.doc_id, f.version, f.file_name, f.stratum,
  CASE WHEN f.stratum IS NULL THEN 'other'
       WHEN (SELECT count(*) FROM f g WHERE g.version = f.version AND g.stratum = f.stratum) >= 2 THEN 'duplicate'
       WHEN f.stratum IN ('urban', 'rural') AND v.n_all = 1 THEN 'shadowed'
       ELSE 'model' END AS status,
  (v.n_all = 1 OR (v.n_all = 0 AND v.n_urban = 1 AND v.n_rural = 1)) AS version_usable
FROM f JOIN v USING (version)

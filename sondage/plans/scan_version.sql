-- scan_version
SELECT d.doc_id, d.version, d.file_name, v.created_at
FROM cart_documents d JOIN dataset_versions v USING (version)
WHERE v.created_at = (SELECT max(created_at) FROM dataset_versions)

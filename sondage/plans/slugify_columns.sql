-- slugify_columns
SELECT * FROM submission_export

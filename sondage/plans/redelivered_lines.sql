-- redelivered_lines
SELECT seq, any_value(form_id) AS form_id, any_value(exported_at) AS exported_at, count(*) AS copies
FROM submission_export GROUP BY seq HAVING count(*) >= 2

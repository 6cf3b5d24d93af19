-- expand_multiselect
WITH t AS (SELECT respondent_id, string_split_regex(assets, '\s+') AS tokens FROM respondents)
SELECT respondent_id,
  CAST(list_contains(tokens, 'radio') AS INTEGER) AS assets_radio,
  CAST(list_contains(tokens, 'tv') AS INTEGER) AS assets_tv,
  CAST(list_contains(tokens, 'phone') AS INTEGER) AS assets_phone,
  CAST(list_contains(tokens, 'bicycle') AS INTEGER) AS assets_bicycle,
  CAST(list_contains(tokens, 'motorbike') AS INTEGER) AS assets_motorbike
FROM t

-- multiselect_choice_counts
WITH t AS (SELECT assets, string_split_regex(assets, '\s+') AS tokens FROM respondents),
choices AS (SELECT DISTINCT value AS choice FROM config_choices WHERE variable = 'assets')
SELECT c.choice, count(*) FILTER (WHERE list_contains(t.tokens, c.choice)) AS n_selected,
  count(t.assets) AS n_answered
FROM choices c, t GROUP BY c.choice

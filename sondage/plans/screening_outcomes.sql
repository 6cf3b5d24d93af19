-- screening_outcomes
SELECT location, screen_location, coalesce(consent = 'yes', false) AS eligible, count(*) AS n,
  location = screen_location AS agrees
FROM respondents GROUP BY ALL

-- screen_respondents
SELECT respondent_id, coalesce(consent = 'yes', false) AS eligible, screen_location AS stratum FROM respondents

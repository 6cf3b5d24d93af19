-- project_model_variables
SELECT age, assets, decision_maker, distance_km, hh_size, spend, water_source FROM respondents

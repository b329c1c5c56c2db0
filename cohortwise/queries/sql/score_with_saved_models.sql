-- uses: scores_by_model_set
SELECT * EXCLUDE (sets_back) FROM scores_by_model_set WHERE sets_back = 0

-- uses: score_with_saved_models
FROM score_with_saved_models

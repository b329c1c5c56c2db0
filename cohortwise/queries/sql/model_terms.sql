-- One row per saved model and feature. The latest set has sets_back 0.
SELECT
    segment,
    dense_rank() OVER (ORDER BY saved_on DESC) - 1 AS sets_back,
    intercept,
    unnest(features) AS feature,
    unnest(means) AS mean,
    unnest(scales) AS scale,
    unnest(coefficients) AS coefficient
FROM saved_models

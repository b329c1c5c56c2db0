-- uses: yearly_features
SELECT * EXCLUDE (years_back) FROM yearly_features WHERE years_back = 0

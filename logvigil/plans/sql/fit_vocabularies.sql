-- uses: fitted_terms
SELECT * FROM fitted_terms WHERE field NOT IN ('anomalous', 'category')

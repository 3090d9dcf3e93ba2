-- uses: binary_rates
SELECT * FROM binary_rates

-- uses: class_rates
SELECT * FROM class_rates

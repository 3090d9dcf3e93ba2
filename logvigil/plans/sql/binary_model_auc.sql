-- uses: binary_areas
SELECT * FROM binary_areas

SELECT * EXCLUDE (basis) FROM popularities WHERE basis = 'feature'

SELECT * EXCLUDE (basis) FROM similarities WHERE basis = 'feature'

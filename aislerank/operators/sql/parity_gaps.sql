SELECT * EXCLUDE (population) FROM group_gaps WHERE population = 'logged'

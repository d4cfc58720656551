"""Tree ensembles trained with distributed histogram aggregation and stored as tables."""

"""End-to-end jobs that chain the operators and persist their outputs."""

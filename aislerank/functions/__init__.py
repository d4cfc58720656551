"""Distributed algorithms and column expressions that several jobs share."""

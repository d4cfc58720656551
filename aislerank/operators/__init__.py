"""Jobs for each pipeline stage, from cleaning to monitoring."""

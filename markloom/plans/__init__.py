"""Grading pipeline stages, from raw records to one scored row per student."""

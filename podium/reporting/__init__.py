"""Reporting on scored races: prompts, explanations, reports and published statistics."""

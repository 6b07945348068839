"""Audits of staged and stored events: completeness, corrections, timeliness and volume."""

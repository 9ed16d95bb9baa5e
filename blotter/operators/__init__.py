"""Relational operators the reports are built from: ranking, joins, nearest sites, upserts."""

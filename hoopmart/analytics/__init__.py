"""Standings, recent form, ratings and dashboard tables built on the star schema."""

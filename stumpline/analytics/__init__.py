"""Analyses of teams, venues and live play, built on the data model."""

"""Readers of raw inputs: source specs, saved API pages, landed files, the live API."""

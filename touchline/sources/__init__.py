"""Readers for the raw exports and saved documents the jobs start from."""

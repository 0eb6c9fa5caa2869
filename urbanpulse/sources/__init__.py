"""Readers for landed tables and fetched responses, and their validation."""

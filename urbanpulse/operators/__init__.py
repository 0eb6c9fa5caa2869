"""Reusable relational steps shared by the models and jobs."""

"""Structured Streaming versions of the load and refresh jobs."""

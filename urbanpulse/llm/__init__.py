"""Training-data operators over document tables: quality, language, duplicates, leaks, secrets, tokens, neighbours."""

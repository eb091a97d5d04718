"""End-to-end jobs (picklists, trends, treemap) and the named report queries."""

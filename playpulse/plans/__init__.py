"""The warehouse's models, reports, checks and maintenance jobs."""

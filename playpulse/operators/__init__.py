"""Reusable relational operators: interval joins, spans, ranking, checks, sketches."""

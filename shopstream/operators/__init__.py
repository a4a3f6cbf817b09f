"""Relational operators of the analytics: aggregations, joins, tokenizing."""

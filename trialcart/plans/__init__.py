"""Composite jobs built from the operators: category tables, reviews, profiles."""

"""Operators and jobs that turn text and vector tables into language-model training data."""

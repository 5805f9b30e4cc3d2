"""Operators and queries that prepare document corpora for language-model training."""

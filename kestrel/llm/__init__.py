"""Operators and ready jobs that prepare text for language-model training."""

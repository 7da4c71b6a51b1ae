"""Operators that prepare text and web data for language-model training."""

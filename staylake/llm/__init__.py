"""Operators for preparing language-model training data: archives, tokens, filters and mixes."""

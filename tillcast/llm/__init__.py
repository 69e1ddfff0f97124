"""Operators that prepare documents and vectors for language-model training."""

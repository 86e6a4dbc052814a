"""Operators that clean, tokenize and check text corpora for language-model training."""

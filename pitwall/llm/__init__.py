"""Operators for preparing language-model training text: extraction, dedup, filtering, mixing, scoring."""

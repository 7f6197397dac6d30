"""Operators for preparing language-model training text: sharding, counting, scanning, scoring, joining, packing."""

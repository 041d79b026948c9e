"""Text preprocessing for language model training: extraction, filtering, deduplication, mixing and tokenisation.

Nothing else in Paperloom depends on this package. Operators that add columns overwrite existing
columns with the same name and preserve all others.
"""

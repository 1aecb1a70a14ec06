"""Text preprocessing for language model training: deduplication, filtering, scanning, mixing and chat formatting.

The operators take and return DataFrames. Nothing else in the library depends on them.
"""

"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` (long) and ``text`` (string) columns. Both may contain nulls or duplicates.
Operators that label documents preserve extra columns, overwriting any that share a name with an output column; other
operators ignore extra columns. Empty input produces an empty result with the usual output schema.
"""

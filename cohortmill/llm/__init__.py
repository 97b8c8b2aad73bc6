"""Text preprocessing for language model training: filtering, deduplication, search, tokenisation and packing.

Every operator takes a DataFrame and the names of its input columns, and is unaffected
by other columns. An output column replaces any existing column of the same name.
"""

"""Text corpus preparation for language models: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame and the names of the columns they read. Unless documented otherwise,
they preserve all rows and columns, an output column replaces an input column of the same name,
null text is treated as empty, and an empty input produces an empty result.
"""

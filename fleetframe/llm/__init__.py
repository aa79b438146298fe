"""Training data preparation for language models: filtering, deduplication, mixing and encoding.

Operators take a DataFrame, read the columns listed in their docstrings and ignore all others,
regardless of name. Empty input produces an empty result. The rest of the library does not
depend on this package.
"""

"""Text preprocessing for LLM training: filtering, deduplication, cleaning and tokenisation.

Each operator is a DataFrame transformation in its own module. ``queries`` applies the operators
to the tables in a corpus directory. Nothing else in the library depends on this package.
"""

"""Column-expression builders: parsing, text cleaning and digests.

Each returns a ``Column`` made of built-in Spark functions, so it stays
inside whole-stage code generation.
"""

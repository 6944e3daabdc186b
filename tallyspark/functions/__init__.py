"""Column expressions: tokenizers, fixed-width field parsers and value parsers.

Every function maps ``Column`` to ``Column`` with built-in Spark expressions, so
it runs inside whole-stage code generation and never calls back into Python.
"""

"""Operators that prepare a text corpus for language model training.

Each takes a table of documents, reads only the columns listed in its docstring, and ignores or
passes through the rest. Null text is treated as empty, and empty input yields empty output.
"""

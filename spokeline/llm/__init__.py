"""Operators for preparing language-model training text.

Each module takes and returns DataFrames; nothing outside this subpackage imports it.
"""

"""Operators for preparing language-model training data.

Each module holds one operator as functions over DataFrames, followed by the
job that applies it to whole source tables.  Nothing outside this package
imports it.
"""

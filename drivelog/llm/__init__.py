"""Operators that prepare text for language-model training, and the queries that apply them.

Each module holds one operator as functions from DataFrames to DataFrames; ``queries`` applies
them to the tables of a folder. Nothing else in the package imports this subpackage.
"""

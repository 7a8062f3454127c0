"""Preparing text and vector collections for language-model training.

Each module holds one operator: a function of DataFrames or columns that knows nothing about
folders or table names. ``jobs`` applies the operators to whole tables.
"""

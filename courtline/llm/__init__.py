"""Preparation of language-model training data: deduplication, mixing, filtering, tokenising and formatting.

Each module holds one operator as functions from DataFrame to DataFrame.
Nothing outside this package imports it.
"""

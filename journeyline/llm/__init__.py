"""Preparing text corpora for language-model training.

One module for each operation; ``jobs`` applies them to stored tables.
"""

"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface; ``queries`` applies
the operators to the tables of a folder with production parameters.
"""

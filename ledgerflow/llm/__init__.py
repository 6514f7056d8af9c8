"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame.
``queries`` applies them to a folder of tables with production settings.
"""

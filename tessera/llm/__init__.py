"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and column names and returns DataFrames; the named queries over a
folder of tables are in :mod:`tessera.llm.queries`.
"""

"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames; :mod:`lotline.llm.jobs` applies
them to a folder of corpus tables. Nothing outside this package imports it.
"""

"""Preparing text corpora for language-model training: one module per operator.

Every operator takes DataFrames and returns a DataFrame.  A table of
documents has at least ``doc_id`` and ``text``; further columns are ignored
or carried along as each operator states.
"""

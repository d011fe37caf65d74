"""Operators that prepare text corpora for language-model training.

Each module holds one operator (general interface, real outputs) and the thin
query that runs it over a data folder.  Nothing outside this subpackage
imports it.
"""

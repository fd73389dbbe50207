"""Operators that prepare text and vector corpora for language models.

Every operator takes and returns DataFrames.  The named queries over the
stored tables are in :mod:`gridlens.llm.queries`.
"""

"""Preparing text corpora for model training: deduplication, filtering, privacy and mixing.

Nothing else in the library imports this package. Its operators take and return DataFrames;
:mod:`sessionlake.llm.reports` applies each of them to a folder of tables.
"""

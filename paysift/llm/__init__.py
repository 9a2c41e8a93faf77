"""Preparing text corpora for training language models.

Each module holds one operation on a table of texts: quality filtering,
de-duplication, decontamination, mixing, formatting, scoring and storage. The
functions take and return DataFrames with any further columns kept;
``paysift.llm.jobs`` applies them to the tables of a data folder.
"""

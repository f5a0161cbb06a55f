"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text``
and any further columns) or pages.  Operators take and return DataFrames, keep
every row of their input accounted for, and cut long lineages by tables written
below the shared folder of the session (``spark.checkpoint.dir``).
"""

"""Operators that prepare text for language-model training.

Each module holds one operator. They read ``documents`` (doc_id, text and any
further columns), work on whole texts and run as Spark jobs over all rows.
"""

"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package. Its operators read the columns ``doc_id``,
``text`` and ``lang`` by name. Output columns overwrite input columns with the same name.
"""

"""Evaluation metrics for binary classifiers.

Every metric takes a *scored* DataFrame, with a ``label`` of 0 or 1 and a non-null ``score``, and the
grouping columns ``by``. Without ``by``, the whole DataFrame is treated as one group.
"""

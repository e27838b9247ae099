"""Preparation of text corpora for training language models.

Mixing of sources, quality rules and a line-level quality classifier, near-duplicate
and repeated-passage removal, packing, token files, web archives and URL lists.  Each
module holds one operator and the job that applies it to a whole table.
"""

"""Prepare a text corpus for language model training: filter, deduplicate, mix and tokenise.

Nothing else in fitloom imports this package. Its operators select only the columns they need, so
extra input columns never cause name collisions. Empty input produces empty output.
"""

"""Preparing a text corpus for language-model training.

`jobs.py` has the entry points; each module beside it is an operator over DataFrames or a helper
that its tasks call. The rest of rowtide does not depend on this package.
"""

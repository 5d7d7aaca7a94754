"""Prepare a text corpus for language model training: filter, deduplicate, tokenize and pack.

The rest of the library never imports this package. Its operators take and return DataFrames. They
select only the columns they need, so other input columns cannot collide with their output columns.
Multi-pass operators materialize intermediate tables in the cluster's shared directory, so the data
survives executor loss.
"""

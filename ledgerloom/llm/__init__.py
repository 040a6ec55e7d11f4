"""Preparation of text corpora for language-model training, as Spark jobs.

Every operator takes and returns DataFrames and names its columns as arguments. Shared rules:
a NULL text counts as empty, other columns pass through or are ignored, and repeated rows are
each answered. What an operator needs beyond that stands in its own module.
"""

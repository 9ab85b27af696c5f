"""Preparation of language-model training text: filters, near-duplicate search, redaction, scoring, tokens and packing.

Every operator takes and returns DataFrames. Work that built-in functions cannot express runs in Arrow batches
inside tasks, a few megabytes of text at a time, so memory does not depend on how long the documents are.
"""

"""Preparing text corpora for language-model training: cleaning, matching, ordering, packing.

Every operator takes and returns DataFrames and works on whole tables and whole texts.
"""

"""Preparing text corpora for training: filtering, deduplication, scanning, mixing and packing.

Each module holds one operator that takes a DataFrame of documents and returns a DataFrame;
``jobs`` applies them to stored tables. Documents need an id column and a text column; extra
columns are never read by name, so they cannot clash with what an operator computes.
"""

"""Corpus preprocessing for language model training: filtering, deduplication, source mixing and tokenization.

Each module implements one DataFrame operator, and ``jobs`` applies them to the tables in a data directory.
The numerical routines they run inside Spark tasks are in ``kernels``.
"""

"""Preparing training text at scale: cleaning, de-duplication, mixing, packing and search.

Every operator takes and returns DataFrames.  Nothing outside this package imports it.
"""

"""Preparing documents for language-model training: tokens, mixing, duplicates, search, packing.

Every module holds one operator on DataFrames and a thin function of ``(spark, data_dir)``
that applies it to a folder of tables. Nothing else in the library imports this package.
"""

"""Preparation of large text corpora for language-model training.

Each module holds one operator with its query functions. An operator takes
DataFrames and column names; a query function takes ``(spark, folder)`` and
applies the operator to whole tables of that folder.
"""

"""Batch jobs, one package per subject area.

A job is a function ``(spark, source_dir) -> DataFrame``. Jobs that publish tables, reports or models also take an
``output_dir``. Their DataFrame transformations are defined in the sibling modules of each ``jobs`` module.
"""

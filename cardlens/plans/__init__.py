"""Batch jobs, one package per subject area.

Each package consists of DataFrame transformations, or jobs that take a ``Warehouse`` and write their
results to it. Its ``queries`` module binds those to a folder of raw tables as
``query(spark, data_dir)``, and its ``sql`` folder holds equivalent plain SQL queries for testing.
"""

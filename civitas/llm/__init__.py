"""Preparation of text and vectors for training language models.

Every module offers one operation on plain DataFrames with parameters for
column names; ``civitas.llm.jobs`` applies them to a folder of tables.
Nothing else in the library imports this subpackage.
"""

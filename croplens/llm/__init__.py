"""Operators that prepare text for training language models.

Each module works on any table with an id and a text column and returns a
DataFrame; :mod:`croplens.llm.queries` applies them to the standard tables.
"""

"""Preparing text and vectors for language-model training, as Spark jobs over whole tables.

Each module holds one operator (a function from DataFrame to DataFrame) and the job that applies
it to the tables of a folder. ``rolling``, ``seen``, ``components`` and ``stored`` are shared by
the operators.
"""

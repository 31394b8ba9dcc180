"""Operators for preparing language-model training text on Spark.

Each module holds one operator with a general interface and one job function
of (spark, folder of tables) that applies it to a whole table. Operators read
only the id and text columns they are given, so other columns, whatever their
names, never clash with their results.
"""

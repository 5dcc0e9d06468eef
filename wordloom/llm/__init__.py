"""Preparing text corpora for language-model training, on Spark.

One module per operator; each has a general function over a DataFrame and a
job over the tables ``documents``, ``labels`` and ``conversations``.
"""

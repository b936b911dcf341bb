"""The shop's analytics jobs.

Each public job takes a ``SparkSession`` and the folder holding the tables
and returns a DataFrame; the DataFrame-to-DataFrame steps beside it can be
reused on any input with the same columns, batch or streaming.
"""

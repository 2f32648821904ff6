"""Text-corpus operators for preparing language-model training data.

Each module holds one operator over DataFrames of documents or vectors, plus
the job that applies it to a folder of tables.  Nothing outside this
subpackage imports it.
"""

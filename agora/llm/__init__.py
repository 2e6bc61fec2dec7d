"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames;
:mod:`agora.llm.queries` applies them to a folder of tables. Functions that run
in Python workers are imported there by name, so executors need this package
installed (or shipped with ``--py-files``).
"""

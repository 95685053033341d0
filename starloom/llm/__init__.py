"""Operators for building text training data at scale.

Each module holds one operator with its own general interface and a
``<name>_job(spark, root)`` that applies it to the tables under ``root``.
Python workers import this package, so a cluster needs it installed or
shipped with ``--py-files``.
"""

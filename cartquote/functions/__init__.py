"""Spark SQL expression builders for money, text and timezone-naive timestamps.

Each builder takes SQL expression strings and returns one, for use with ``selectExpr``, ``where``
or the helpers in :mod:`cartquote.functions.columns`.
"""

"""Helpers for safely embedding identifiers, literals and expressions in Spark SQL."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal. Braces are escaped to prevent Spark's ``${variable}`` substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def aliased_columns(**expressions: str) -> list[Column]:
    """Return each expression as a column aliased to its keyword, for ``select``, ``groupBy`` and ``agg``."""
    return [
        expr(f"{expression} AS {quote_identifier(name)}")
        for name, expression in expressions.items()
    ]

"""Helpers that give a result its published column names, order and types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_columns(spec: str) -> list[tuple[str, str]]:
    """Split ``"a BIGINT, b DECIMAL(18,2)"`` into ``[("a", "BIGINT"), ...]``."""
    out, depth, token = [], 0, ""
    for ch in spec:
        if ch == "," and depth == 0:
            out.append(token)
            token = ""
            continue
        depth += ch == "("
        depth -= ch == ")"
        token += ch
    if token.strip():
        out.append(token)
    pairs = []
    for item in out:
        name, typ = item.strip().split(" ", 1)
        pairs.append((name, typ.strip()))
    return pairs


def conform(df: DataFrame, spec: str) -> DataFrame:
    """Select the columns named in ``spec`` in that order, cast to its types."""
    return df.select([F.col(n).cast(t).alias(n) for n, t in parse_columns(spec)])

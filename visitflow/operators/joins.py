"""Audited inner join on same-named keys.

Keys are compared as canonical text on both sides, null matching null by default, so a
numeric visit key on one side meets the same key written as text on the other. Clashing
non-key columns get ``_x``/``_y`` suffixes, and the join can be audited: input and result
shapes and the number of repeated rows in the full result.
"""

from __future__ import annotations

import logging
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.functions import key_text

log = logging.getLogger(__name__)

# About as many rows of both sides as one task sorts or groups in memory.
TASK_ROWS = 1_000_000


def repeated_names(df: DataFrame) -> list[str]:
    """Column names that occur more than once (case-insensitively, as Spark resolves them)."""
    counts = Counter(c.lower() for c in df.columns)
    return sorted(name for name, n in counts.items() if n > 1)


def check_inputs(left: DataFrame, right: DataFrame, keys: list[str], output_columns: list[str] | None) -> None:
    """Warn about repeated column names; fail when a repeated name is a key or an output."""
    needed = {k.lower() for k in keys} | {c.lower() for c in (output_columns or [])}
    for side, df in (("left", left), ("right", right)):
        repeated = repeated_names(df)
        if repeated:
            log.warning("%s join input repeats column names: %s", side, repeated)
            bad = needed.intersection(repeated)
            if bad:
                raise ValueError(f"{side} join input repeats key or output columns {sorted(bad)}")
    for k in keys:
        for side, df in (("left", left), ("right", right)):
            if k not in df.columns:
                raise ValueError(f"join key {k!r} is missing from the {side} input")


def _text_key(df: DataFrame, name: str) -> Column:
    return key_text(df[name], df.schema[name].dataType)


def _tasks(df: DataFrame, rows: int | None) -> int:
    """How many tasks ``rows`` need, or 0 if Spark's own number of shuffle partitions is enough."""
    tasks = 1 + (rows or 0) // TASK_ROWS
    return tasks if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else 0


def _dealt(side: DataFrame, key: str, keys: list[str], tasks: int, null_safe: bool) -> DataFrame:
    """A side with its keys as one struct named ``key``, dealt out by it. Nulls inside equal structs are equal."""
    parts = [f"{key}{i}" for i in range(len(keys))]
    side = side if null_safe else side.dropna(subset=parts)
    whole = F.struct(*[F.col(part).alias(f"k{i}") for i, part in enumerate(parts)])
    return side.withColumn(key, whole).drop(*parts).repartition(tasks, key)


def full_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    null_safe: bool = True,
    suffixes: tuple[str, str] = ("_x", "_y"),
    rows: int | None = None,
) -> DataFrame:
    """Inner join on text keys holding each key once and every other column of both sides.

    Column order: the left columns (keys as text, clashing names suffixed), then the right
    non-key columns. The inputs are not changed. With ``rows``, how many both sides have together,
    large inputs are joined by more tasks, not by larger ones.
    """
    key_set = set(keys)
    left_rest = [c for c in left.columns if c not in key_set]
    right_rest = [c for c in right.columns if c not in key_set]
    clash = set(left_rest) & set(right_rest)

    lsel = []
    for c in left.columns:
        if c in key_set:
            lsel.append(_text_key(left, c).alias(f"__k{keys.index(c)}"))
        else:
            lsel.append(left[c].alias(c + suffixes[0] if c in clash else c))
    rsel = [_text_key(right, k).alias(f"__r{i}") for i, k in enumerate(keys)] + [
        right[c].alias(c + suffixes[1] if c in clash else c) for c in right_rest
    ]
    l2 = left.select(*lsel)
    r2 = right.select(*rsel)
    cond = None
    tasks = _tasks(left, rows)
    if tasks:
        l2, r2 = _dealt(l2, "__k", keys, tasks, null_safe), _dealt(r2, "__r", keys, tasks, null_safe)
        cond = l2["__k"] == r2["__r"]
    for i in range(0 if tasks else len(keys)):
        lk, rk = l2[f"__k{i}"], r2[f"__r{i}"]
        eq = lk.eqNullSafe(rk) if null_safe else (lk == rk)
        cond = eq if cond is None else cond & eq
    joined = l2.join(r2, on=cond, how="inner")
    out = []
    for c in left.columns:
        if c in key_set:
            out.append(F.col(f"__k.k{keys.index(c)}" if tasks else f"__k{keys.index(c)}").alias(c))
        else:
            out.append(F.col(c + suffixes[0] if c in clash else c))
    out += [F.col(c + suffixes[1] if c in clash else c) for c in right_rest]
    return joined.select(*out)


def project(full: DataFrame, output_columns: list[str]) -> DataFrame:
    """Keep the listed columns in order; a name the join lacks is an error."""
    missing = [c for c in output_columns if c not in full.columns]
    if missing:
        raise ValueError(f"output columns not in the join result: {missing}")
    return full.select(*output_columns)


def shape(df: DataFrame) -> tuple[int, int]:
    return df.count(), len(df.columns)


def duplicated_rows(df: DataFrame) -> int:
    """Rows minus distinct rows, nulls comparing equal; 0 for an empty frame.

    One grouped count over all columns: the map side collapses repeats before the shuffle.
    """
    counts = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    row = counts.agg(F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("distinct")).first()
    if row is None or row["rows"] is None:
        return 0
    return int(row["rows"]) - int(row["distinct"])


def _digest(cols: list[Column]) -> Column:
    """128 bits that stand for the values of simple columns; hashes skip nulls, so these are flagged."""
    flagged = [part for c in cols for part in (c, c.isNull())]
    return F.struct(*[F.xxhash64(F.lit(seed), *flagged).alias(f"h{seed}") for seed in (1, 2)])


def repeated_join_rows(
    left: DataFrame, right: DataFrame, keys: list[str], joined_rows: int, rows: int | None = None
) -> int:
    """Rows minus distinct rows of ``full_join(left, right, keys)``, which has ``joined_rows`` rows.

    Each distinct left row of a key meets each distinct right row once, so counting these on both
    sides is enough. The joined rows, often many times more, are never grouped. ``rows`` is as in ``full_join``.
    """
    tasks = _tasks(left, rows)
    sides = []
    for df, count in ((left, "lefts"), (right, "rights")):
        key = [_text_key(df, k) for k in keys]
        rest = [df[c] for c in df.columns if c not in keys]
        digests = df.select(_digest(key).alias("key"), _digest([*key, *rest]).alias("row"))
        digests = digests.repartition(tasks, "key") if tasks else digests
        sides.append(digests.distinct().groupBy("key").agg(F.count("*").alias(count)))
    distinct = sides[0].join(sides[1], "key").agg(F.sum(F.col("lefts") * F.col("rights"))).first()[0]
    return joined_rows - (distinct or 0)


@dataclass
class JoinAudit:
    """One audit record of a join."""

    df1_shape: tuple[int, int]
    df2_shape: tuple[int, int]
    join_columns: list[str]
    output_columns: list[str]
    result_shape: tuple[int, int]
    duplicated_rows: int

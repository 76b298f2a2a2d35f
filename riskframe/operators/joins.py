"""Equi-joins that stay balanced when one key holds a large share of the rows.

A history table can have one client owning a third of its rows. In a plain shuffle
join all of them meet in one task. ``salted_join`` finds such hot keys first, in one
pass over the key column, spreads each hot key's rows over ``salts`` sub-keys by a hash of
the row, and replicates only the hot keys' rows on the other side. Cold keys join as
usual. The result is the same as the plain join. Both sides are shuffled: Spark guesses the
other side's size from its compressed files, and a broadcast on that guess would gather
every key on the driver. ``join_to_many`` is for the case where the
rows to keep are on the side with one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "__salt"


def hot_keys(df: DataFrame, key: str, fraction: float = 0.01) -> list:
    """Keys that hold about ``fraction`` of the non-null rows or more.

    One pass with a frequent-items sketch of fixed size. Its counts can be off by a little,
    which only changes how evenly the rows are spread, never a join's result.
    """
    wanted = int(1 / fraction) + 1  # no more keys than that can hold so many rows
    sketch = F.call_function("approx_top_k", F.col(f"`{key}`"), F.lit(wanted), F.lit(min(100 * wanted, 1_000_000)))
    found = df.where(F.col(f"`{key}`").isNotNull()).agg(sketch.alias("top"), F.count("*").alias("n")).first()
    return [r["item"] for r in found["top"] or [] if r["count"] >= fraction * found["n"]]


def salted_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner", salts: int = 64,
                fraction: float = 0.01, hot: list | None = None) -> DataFrame:
    """``big.join(small, key, how)`` with the hot keys of ``big`` split over ``salts`` tasks.

    ``small`` must have at most one row per key (a dimension such as the labels), and
    ``how`` is one of inner, left, left_semi or left_anti (``big`` on the left).
    """
    hot = hot_keys(big, key, fraction) if hot is None else hot
    if not hot:
        return big.join(small.hint("merge"), key, how)
    is_hot_big = F.col(key).isin(*hot)
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in big.columns])
    salted_big = big.withColumn(SALT, F.when(is_hot_big, F.pmod(row_hash, F.lit(salts).cast("long")))
                                .otherwise(F.lit(0).cast("long")))
    zero, last = F.lit(0).cast("long"), F.lit(salts - 1).cast("long")
    spread = F.when(F.col(key).isin(*hot), F.sequence(zero, last)).otherwise(F.array(zero))
    salted_small = small.withColumn(SALT, F.explode(spread))
    return salted_big.join(salted_small.hint("merge"), [key, SALT], how).drop(SALT)


def join_to_many(one: DataFrame, many: DataFrame, key: str, salts: int = 64, hot: list | None = None) -> DataFrame:
    """``one.join(many, key, "left")``, for keys that are unique in ``one`` but can crowd ``many``.

    Neither salting nor adaptive execution can split a hot key of a left join's right side. So the
    pairs come from an inner join with ``many`` leading, and the rows of ``one`` without any are added.
    """
    rest = [c for c in many.columns if c != key]
    pairs = salted_join(many, one, key, "inner", salts, hot=hot).select(*one.columns, *rest)
    alone = one.join(many.select(key).distinct(), key, "left_anti")
    return pairs.unionByName(alone, allowMissingColumns=True)

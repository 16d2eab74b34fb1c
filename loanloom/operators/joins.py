"""Salted join for data skewed by null, placeholder or other hot join keys."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACEHOLDER_SALT_BUCKETS = 1024


def has_null_key(keys: Sequence[str]) -> Column:
    """Return whether any join key is null, in which case the row cannot match."""
    return reduce(or_, map(F.isnull, keys))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str] = (),
    placeholder: Column | None = None,
) -> DataFrame:
    """Left or inner equi-join `df` to an aggregated `lookup`, with the same result as an unsalted join.

    Key skew in `df` is mitigated in three ways:

    - Rows with a null key, which a left join keeps, are distributed by a hash of the `spread_by` columns.
    - Rows whose key matches `placeholder` are salted, and the few matching lookup rows are replicated per salt.
    - Any other hot key is left to AQE skew join handling. Spark only splits a join that reads directly
      from two shuffles, which excludes one on top of an aggregate by the same key. Adding the salt to the
      join keys forces a separate shuffle of the lookup.
    """
    # Regular keys use their own hash as the salt. A constant would also work, but the optimizer would remove it.
    key_hash = F.hash(*keys)
    spread_hash = F.hash(*keys, *spread_by)
    salt = F.when(has_null_key(keys), spread_hash).otherwise(key_hash)
    lookup_salt = key_hash
    if placeholder is not None:
        salt = F.when(
            placeholder, F.pmod(spread_hash, PLACEHOLDER_SALT_BUCKETS)
        ).otherwise(salt)
        all_salts = F.sequence(F.lit(0), F.lit(PLACEHOLDER_SALT_BUCKETS - 1))
        lookup_salt = F.explode(
            F.when(placeholder, all_salts).otherwise(F.array(key_hash))
        )
    salted_lookup = lookup.withColumn("_salt", lookup_salt)
    return (
        df.withColumn("_salt", salt)
        .join(salted_lookup, [*keys, "_salt"], how)
        .drop("_salt")
    )

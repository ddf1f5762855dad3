"""Equi-joins that tolerate skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.dedup import Key, key_columns

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_SIEVE_WORDS = 1 << 20


def lookup_join(
    rows: DataFrame, table: DataFrame, key: Key, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has at most one row per key.

    The join is null-safe. Spark broadcasts ``table`` if it is small at runtime, and otherwise splits
    skewed partitions across tasks. Skew handling only applies when both sides are shuffled for the
    join itself; the null-safe condition ensures this even if ``table`` was just grouped by the key.
    """
    key_names = key_columns(key)
    right = table.withColumnsRenamed({name: _right_alias(name) for name in key_names})
    return rows.join(right, _build_join_condition(key_names, "<=>"), how).drop(
        *map(_right_alias, key_names)
    )


def filter_new_rows(rows: DataFrame, existing: DataFrame, key: Key) -> DataFrame:
    """Return the rows whose key is not in ``existing``. Keys in ``rows`` must be non-null and unique.

    Uses an outer join because the optimizer would push an anti-join below the upstream deduplication,
    shuffling every duplicate of a hot key to one task.
    """
    key_names = key_columns(key)
    existing_keys = existing.selectExpr(
        *(f"`{name}` AS `{_right_alias(name)}`" for name in key_names)
    )
    unmatched = rows.join(
        existing_keys, _build_join_condition(key_names, "="), "left"
    ).filter(F.col(_right_alias(key_names[0])).isNull())
    return unmatched.drop(*existing_keys.columns)


def anti_join(rows: DataFrame, right: DataFrame, key: Key) -> DataFrame:
    """Return the rows whose key is not in ``right``. Keys may be null or duplicated on either side."""
    right_keys = (
        right.select(*key_columns(key)).distinct().withColumn("_known", F.lit(True))
    )
    return lookup_join(rows, right_keys, key).filter("_known IS NULL").drop("_known")


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches for ``keys`` and definite non-matches.

    Broadcasts a single-hash Bloom filter of bounded size. The false positive rate is about 1.5% per million
    keys, so the possible matches still need an exact join. Matching is null-safe.
    """
    bit_index = F.pmod(F.xxhash64(*keys.columns), F.lit(_SIEVE_WORDS * 64))
    word_index = F.shiftright(bit_index, 6)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    cast_keys = keys.select(
        *(
            F.col(name).try_cast(rows.schema[name].dataType).alias(name)
            for name in keys.columns
        )
    )
    bloom_filter = cast_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined.filter(may_match).drop(*bloom_filter.columns), joined.filter(
        ~may_match
    ).drop(*bloom_filter.columns)


def _right_alias(name: str) -> str:
    return f"_their_{name}"


def _build_join_condition(names: list[str], operator: str) -> Column:
    return F.expr(
        " AND ".join(f"`{name}` {operator} `{_right_alias(name)}`" for name in names)
    )

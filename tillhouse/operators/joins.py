"""Joins that handle skewed and null keys."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.session import PARTITIONS_SETTING, checkpoint

BROADCAST_LIMIT_SETTING = "spark.tillhouse.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 48 * 1024 * 1024

# A salted join splits its rows into at least this many buckets of roughly equal size.
MIN_SALT_BUCKETS = 1024

# The Bloom filter uses one 64-bit word for about three keys, and each word is one broadcast row.
_KEY_BYTES_PER_WORD, _BYTES_PER_WORD = 128, 48

# Equal values of these types have equal hashes. That does not hold for collated strings.
_HASHED_TYPES = ("string", "int", "bigint", "date")

# A join function that takes rows, a lookup table, the join keys and an optional join type.
Join = Callable[..., DataFrame]


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the key columns from ``left``."""
    aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the size in bytes of a DataFrame in a join's hash table."""
    length_exprs = [
        f"coalesce(octet_length(string(`{name}`)), 0)"
        for name, dtype in rows.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    ]
    row_size = " + ".join([str(16 * (len(rows.columns) + 1)), *length_exprs])
    return rows.selectExpr(f"coalesce(sum({row_size}), 0)").first()[0]


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether ``rows`` fits within the broadcast limit.

    This scans the DataFrame, so it should be stored or checkpointed.
    """
    return estimate_size_bytes(rows) <= _broadcast_limit(rows)


def _broadcast_limit(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` fits within the broadcast limit.

    The fallback is a plain shuffle join, so use this only when the join keys are not skewed.
    """
    return F.broadcast(rows) if is_broadcastable(rows) else rows


def semi_join(rows: DataFrame, keys: DataFrame, key_bytes: int) -> DataFrame:
    """Return the rows that match ``keys``, using null-safe equality.

    ``key_bytes`` is the :func:`estimate_size_bytes` of ``keys``. If they are too large to
    broadcast, a Bloom filter limits the shuffle to rows that are likely to match.
    """
    if key_bytes <= _broadcast_limit(keys):
        return join_null_safe(rows, F.broadcast(keys), keys.columns, "left_semi")
    candidates, _ = _split_by_bloom_filter(rows, keys, key_bytes)
    return join_null_safe(candidates, keys, keys.columns, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame, key_bytes: int) -> DataFrame:
    """Return the rows that :func:`semi_join` excludes, limiting the shuffle in the same way."""
    if key_bytes <= _broadcast_limit(keys):
        return join_null_safe(rows, F.broadcast(keys), keys.columns, "left_anti")
    candidates, unmatched = _split_by_bloom_filter(rows, keys, key_bytes)
    return unmatched.union(join_null_safe(candidates, keys, keys.columns, "left_anti"))


def _split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches with a broadcast Bloom filter."""
    num_words = min(
        key_bytes // _KEY_BYTES_PER_WORD, _broadcast_limit(keys) // _BYTES_PER_WORD
    )
    is_hash_compatible = all(
        key in rows.dtypes and key[1] in _HASHED_TYPES for key in keys.dtypes
    )
    if num_words < 1 or not is_hash_compatible:
        return rows, rows.limit(0)
    key_hash = F.xxhash64(*keys.columns)
    one = F.lit(1).cast("long")
    positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    masks = [F.call_function("shiftleft", one, position) for position in positions]
    bits = reduce(lambda left, right: left.bitwiseOR(right), masks)
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(num_words))
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bits).alias("_bits")
    )
    joined = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.col("_bits").bitwiseAND(bits).eqNullSafe(bits)
    return tuple(
        joined.filter(cond).drop("_word", "_bits") for cond in (may_match, ~may_match)
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a stored or checkpointed lookup to a large table whose keys may be skewed."""
    return choose_join_strategy(lookup)(rows, lookup, on, how)


def choose_join_strategy(lookup: DataFrame, keys_like: DataFrame | None = None) -> Join:
    """Return a broadcast join if ``lookup`` is small enough, otherwise a salted join.

    Salting needs key frequencies. ``keys_like`` is an optional table to count them from that is
    cheaper to read than the rows being joined, such as the raw extract they are derived from.
    """
    return (
        broadcast_join
        if is_broadcastable(lookup)
        else partial(salted_join, keys_like=keys_like)
    )


def broadcast_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast a small lookup to avoid shuffling ``rows``. See :func:`choose_join_strategy`."""
    return rows.join(F.broadcast(lookup), list(on), how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting each hot key (including null) in proportion to its rows.

    The salt is a hash of the row, so partitioning is deterministic across task retries.
    """
    hot_keys = F.broadcast(
        checkpoint(_find_hot_keys(rows if keys_like is None else keys_like, on))
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            join_null_safe(df, hot_keys, on, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salted = add_salt(
        rows, F.when(num_salts > 1, F.pmod(_row_hash(rows), num_salts)).otherwise(0)
    )
    replicated = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def _row_hash(rows: DataFrame) -> Column:
    """Hash all columns except maps and variants, which Spark cannot hash."""
    names = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.xxhash64(*["`" + name.replace("`", "``") + "`" for name in names])


def _find_hot_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the top N keys and their salt counts. Every other key has under 1/N of the rows."""
    num_buckets = max(
        MIN_SALT_BUCKETS, int(rows.sparkSession.conf.get(PARTITIONS_SETTING))
    )
    key_counts = rows.groupBy(*on).agg(F.count("*").alias("_rows"))
    hot_keys = key_counts.orderBy(F.desc("_rows")).limit(num_buckets)
    share = F.col("_rows") / F.sum("_rows").over(Window.partitionBy())
    return hot_keys.select(*on, F.ceil(share * num_buckets).alias("_salts"))

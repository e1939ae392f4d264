"""Join strategies shared by several operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.scratch import BROADCAST_ROWS, materialize, materialize_with_count

TILE_ROWS = 1000
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 100
FILTER_WORDS = 2**21
# Above this many keys, the Bloom filter's false positive rate exceeds 50%.
BLOOM_FILTER_KEYS = 32 * FILTER_WORDS


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fanout(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition across all shuffle partitions before a fan-out, and hint a sort-merge join.

    Spark plans from the size before the fan-out, so it would otherwise process a small input in
    a single task, or even broadcast the expanded result.
    """
    return rows.repartition(get_shuffle_partitions(rows), *columns).hint("merge")


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with one or a few rows per key.

    Adaptive query execution (AQE) splits a hot key only if both sides come directly from the join's
    own shuffles. A side that was just aggregated by the join key has no such shuffle, so all rows
    for the key would go to one task. Also joining on the key hash restores both shuffles.

    Key comparison is null-safe, as in ``groupBy``. ``how`` must be an inner or any left join type.
    """
    aliases = {key: f"_table_{key}" for key in keys}
    left_keys = [F.col(key) for key in keys]
    right_keys = [F.col(aliases[key]).cast(rows.schema[key].dataType) for key in keys]
    conditions = [
        F.xxhash64(*left_keys) == F.xxhash64(*right_keys),
        *map(F.equal_null, left_keys, right_keys),
    ]
    return rows.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salted_lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like :func:`lookup_join`, but salt hot keys explicitly, regardless of session settings.

    Key frequencies are counted first, so ``rows`` should be cheap to scan twice. Up to
    ``MAX_HOT_KEYS`` of the most frequent keys are salted by input partition, and their ``table``
    rows are replicated per salt. A key beyond that limit has at most 1/``MAX_HOT_KEYS`` of the rows.
    """
    salts_per_key = F.least(
        F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(get_shuffle_partitions(rows))
    )
    key_hash = _key_hash(rows, keys)
    hot_keys = materialize(
        rows.groupBy(key_hash.alias("_hot"))
        .count()
        .filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), "_hot")
        .limit(MAX_HOT_KEYS)
        .select("_hot", salts_per_key.alias("_salts"))
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.join(
            F.broadcast(hot_keys), key_hash == F.col("_hot"), "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_hot", "_salts")

    num_salts = F.coalesce("_salts", F.lit(1))
    salted_rows = add_salt(rows, F.spark_partition_id() % num_salts)
    replicated_table = add_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return lookup_join(salted_rows, replicated_table, [*keys, "_salt"], how).drop(
        "_salt"
    )


def counted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Count a narrow ``table``, then use a broadcast join up to ``max_rows`` or a salted join above.

    Salted semi and anti joins shuffle only the rows that pass :func:`apply_bloom_filter`, provided
    the table is small enough for the filter to be selective.
    """
    table, row_count = materialize_with_count(table)
    if row_count <= max_rows:
        return lookup_join(rows, F.broadcast(table), keys, how)
    if row_count > BLOOM_FILTER_KEYS or how not in ("left_semi", "left_anti"):
        return salted_lookup_join(rows, table, keys, how)
    joined = salted_lookup_join(apply_bloom_filter(rows, table, keys), table, keys, how)
    return (
        joined
        if how == "left_semi"
        else joined.union(apply_bloom_filter(rows, table, keys, how))
    )


def apply_bloom_filter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Drop most ``rows`` whose ``keys`` are not in ``table``, without shuffling ``rows``.

    The Bloom filter has at most ``FILTER_WORDS`` 64-bit words, so it can be broadcast regardless
    of the key count. It has no false negatives, and a false positive rate of about 5% at 20 million
    keys. Pass ``left_anti`` to return the dropped rows instead.
    """
    key_hash = _key_hash(rows, keys)
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.shiftright(key_hash, offset) % 64
        )
        for offset in (40, 46, 52)
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = table.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, how)


def join_on_signature(
    rows: DataFrame,
    signature_col: str,
    item: str,
    left_filter: Column | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Self-join on ``signature_col``, returning structs ``a`` and ``b`` with the lower ``item`` first.

    Only rows matching ``left_filter`` can be ``a``. Callers should choose selective signatures.
    Any hot signature is split into tiles of about ``tile_rows`` by ``tile_rows``, each with its own
    join key, because Spark's skew handling only considers a join's input size and would not detect
    a large output.
    """
    left_filter = F.lit(True) if left_filter is None else left_filter
    grid_sizes = (
        rows.groupBy(signature_col)
        .agg(F.count_if(left_filter).alias("_across"), F.count("*").alias("_down"))
        .filter((F.col("_across") > 0) & (F.col("_down") > 1))
        .withColumns(
            {axis: F.ceil(F.col(axis) / tile_rows) for axis in ("_across", "_down")}
        )
    )
    with_grid_sizes = lookup_join(rows, grid_sizes, [signature_col])
    tile_keys = [signature_col, "_across", "_down"]
    payload = F.struct(*(name for name in rows.columns if name != signature_col))

    def assign_tiles(
        side: DataFrame, alias: str, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        bucket = F.pmod(F.xxhash64(item), F.col(hash_axis)).alias(hash_axis)
        all_buckets = F.explode(F.sequence(F.lit(0), F.col(replica_axis) - 1)).alias(
            replica_axis
        )
        return repartition_for_fanout(
            side.select(signature_col, bucket, all_buckets, payload.alias(alias)),
            *tile_keys,
        )

    return (
        assign_tiles(with_grid_sizes.filter(left_filter), "a", "_across", "_down")
        .join(assign_tiles(with_grid_sizes, "b", "_down", "_across"), tile_keys)
        .filter(F.col("a")[item] < F.col("b")[item])
        .select("a", "b")
    )


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash ``keys`` cast to their types in ``rows``, so join sides with different integer types match."""
    return F.xxhash64(*(F.col(key).cast(rows.schema[key].dataType) for key in keys))

"""Hot key detection and skew-resistant joins."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.operators.projection import unique_column_name
from erario.sources.workspace import materialize_and_aggregate

# Session config keys and their defaults.
BROADCAST_BYTES_CONF = "spark.erario.broadcastBytes"
HOT_KEY_ROWS_CONF = "spark.erario.hotKeyRows"
DEFAULTS = {BROADCAST_BYTES_CONF: 64 << 20, HOT_KEY_ROWS_CONF: 10_000}

ROW_OVERHEAD_BYTES = 64
SAMPLED_ROWS_PER_HOT_KEY = 200
KEY = "_key"


def _get_int_conf(df: DataFrame, conf_key: str) -> int:
    return int(df.sparkSession.conf.get(conf_key, str(DEFAULTS[conf_key])))


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the session's limit, in bytes, on the measured size of a broadcast table."""
    return _get_int_conf(df, BROADCAST_BYTES_CONF)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def build_hot_key_predicate(
    df: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> Column | None:
    """Return a predicate matching rows with hot keys, or None if there are no hot keys.

    A key is hot if it accounts for at least one shuffle partition's share of the sampled rows, so
    there are never more hot keys than partitions. If ``n_rows`` is given, the sample is sized to
    that share and does not grow with the input. Otherwise it is sized to detect keys with
    ``spark.erario.hotKeyRows`` rows. The predicate only affects how rows are routed, so a
    misclassified key cannot change the result.
    """
    n_partitions = _get_shuffle_partitions(df)
    min_rows = _get_int_conf(df, HOT_KEY_ROWS_CONF)
    if n_rows is not None:
        min_rows = max(n_rows // n_partitions, min(min_rows, SAMPLED_ROWS_PER_HOT_KEY))
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    key_hash = F.xxhash64(*keys)
    top_keys = (
        df.select(key_hash.alias("fingerprint"))
        .sample(fraction, seed=0)
        .rollup("fingerprint")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_rows * fraction)
        .orderBy(F.desc("n"))
        .take(n_partitions + 1)
    )
    counts = {row.fingerprint: row.n for row in top_keys}
    sample_size = counts.pop(None, 0)
    hot_hashes = [key for key, n in counts.items() if n * n_partitions >= sample_size]
    return key_hash.isin(hot_hashes) if hot_hashes else None


@dataclass(frozen=True)
class SideTable:
    """A materialized table with few rows per key, whose measured size selects the join strategy."""

    rows: DataFrame
    n_bytes: int

    @classmethod
    def store(cls, df: DataFrame) -> Self:
        """Materialize the table and measure its size in the same pass."""
        row_bytes = F.octet_length(F.struct("*").cast("string")) + ROW_OVERHEAD_BYTES
        return cls(*materialize_and_aggregate(df, F.sum(row_bytes)))

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return self.n_bytes == 0

    def select(self, *columns: str) -> Self:
        """Select a subset of columns, keeping the measured size as an upper bound."""
        return replace(self, rows=self.rows.select(*columns))


def lookup_join(
    df: DataFrame, table: DataFrame | SideTable, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a DataFrame with skewed keys to a lookup table that has few rows per key.

    Broadcast the table if its measured size is at most ``spark.erario.broadcastBytes``. Otherwise,
    fall back to ``salted_join``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup join cannot be of type {how}")
    lookup = table if isinstance(table, SideTable) else SideTable.store(table)
    if lookup.n_bytes <= get_broadcast_threshold(df):
        return df.join(F.broadcast(lookup.rows), list(keys), how)
    return salted_join(df, lookup.rows, keys, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    n_rows: int | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join like ``lookup_join`` without broadcasting, for a table that grows with the input.

    Rows with hot keys are salted by their partition ID and any ``spread_by`` columns. The matching
    lookup rows are replicated for every salt value. See ``build_hot_key_predicate`` for ``n_rows``.
    """
    is_hot = build_hot_key_predicate(df, keys, n_rows)
    if is_hot is None:
        return df.join(lookup_df.hint("merge"), list(keys), how)
    n_salts = 2 * _get_shuffle_partitions(df)
    # Unlike a random salt, this is stable across retries: a retried task reads the same partition.
    salt_source = (
        F.xxhash64(F.spark_partition_id(), *spread_by)
        if spread_by
        else F.spark_partition_id()
    )
    salt = F.when(is_hot, F.pmod(salt_source, F.lit(n_salts)).cast("int")).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    )
    salt_col = unique_column_name(df, "salt")
    replicated_df = lookup_df.withColumn(salt_col, all_salts).hint("merge")
    return (
        df.withColumn(salt_col, salt)
        .join(replicated_df, [*keys, salt_col], how)
        .drop(salt_col)
    )


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the key columns from the left side."""
    join_key = F.struct(*keys)
    keyed_right_df = right_df.withColumn(KEY, join_key).drop(*keys)
    return left_df.withColumn(KEY, join_key).join(keyed_right_df, KEY, how).drop(KEY)

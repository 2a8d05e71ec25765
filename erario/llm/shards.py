"""A corpus dealt into small shards, which exchange parcels between visits.

A shard sends each of its keys once, however many of its documents have it, and it alone remembers
which do. Relays do the same for many shards, so even a key in every document overloads no task.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from erario.llm import batches
from erario.llm.parcels import MESSAGE_SCHEMA, Inbox
from erario.operators.skew import SideTable, lookup_join
from erario.sources.workspace import (
    compute_bucket_count,
    materialize,
    materialize_bucketed,
)

SHARD_BYTES = 4 << 20
# A small corpus is cut finer, to keep more cores busy.
SMALL_SHARD_BYTES = 256 << 10
FEW_SHARDS = 64
MAX_ID = 2**63 - 1


def compute_shard_count(n_bytes: int, shard_bytes: int = SHARD_BYTES) -> int:
    """The number of shards for so much text."""
    finer = min(FEW_SHARDS, math.ceil(n_bytes / SMALL_SHARD_BYTES))
    return max(1, finer, math.ceil(n_bytes / shard_bytes))


def measure_text_bytes(docs: DataFrame) -> int:
    """The size of all texts, with an allowance for each row."""
    return docs.agg(_total_bytes_expr()).first()[0] or 0


def _total_bytes_expr() -> Column:
    size = F.zeroifnull(F.octet_length(F.col("text").cast("string"))).cast("long")
    return F.sum(size + batches.ROW_BYTES)


@dataclass(frozen=True)
class Shard:
    """The documents of one shard in order of their ids, which is the same at every visit."""

    number: int
    rows: pa.Table
    names: dict[str, str]

    def __getitem__(self, name: str) -> pa.Array:
        """A column of the documents."""
        return self.rows[self.names[name]].combine_chunks()

    @property
    def ids(self) -> np.ndarray:
        """The ids, of which null counts as the greatest."""
        return self.rows["id"].to_numpy()


@dataclass(frozen=True)
class Shards:
    """Documents with their ``shard``. Their own columns are numbered, so that none can clash."""

    rows: DataFrame
    columns: list[str]
    n: int

    @classmethod
    def deal(cls, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> Self:
        """Deal by a hash of id and text, which spreads copies and is the same at every visit.

        Rows that are equal in both, and together larger than a shard, are spread as a flood.
        """
        batches.configure_session(docs.sparkSession)
        digest = F.xxhash64("doc_id", "text")
        loads = (
            docs.groupBy(digest)
            .agg(_total_bytes_expr(), F.count("*"))
            .toDF("digest", "size", "n")
        )
        is_flood = (F.col("n") > 1) & (F.col("size") > shard_bytes)
        n_bytes, n_floods = loads.agg(
            F.zeroifnull(F.sum("size")), F.count_if(is_flood)
        ).first()
        n = compute_shard_count(n_bytes, shard_bytes)

        doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID))
        dealt = docs.select(F.pmod(digest, F.lit(n)), doc_id, digest, "*")
        dealt = dealt.toDF(
            "shard", "id", "digest", *_build_column_aliases(docs.columns)
        )
        if n_floods:
            dealt = _redistribute_hot_keys(
                dealt, SideTable.store(loads.filter(is_flood).select("digest")), n
            )
        return cls(dealt, docs.columns, n)

    def stored(self) -> Self:
        """The shards shuffled once into the shared folder, where every visit finds them whole."""
        n_buckets = compute_bucket_count(self.rows.sparkSession, self.n)
        together = self.rows.repartition(n_buckets, "shard")
        return replace(self, rows=materialize_bucketed(together, n_buckets, "shard"))

    def split(self, n_parts: int) -> list[Self]:
        """At most so many parts, which together have each shard once and under the same number."""
        part = F.col("shard") % n_parts
        return [
            replace(self, rows=self.rows.filter(part == n))
            for n in range(min(n_parts, self.n))
        ]

    def send(self, write: Callable[[Shard], list[pa.Table]]) -> DataFrame:
        """The parcels that ``write`` makes of each shard."""
        columns = self.columns

        def run(key, rows):
            return pa.concat_tables(write(_open(key, rows, columns)))

        run.__name__ = write.__name__
        return self.rows.groupBy("shard").applyInArrow(run, MESSAGE_SCHEMA)

    def visit(
        self,
        parcels: DataFrame,
        handle: Callable[[Shard, Inbox], list[pa.Table]],
        schema: StructType | str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """The rows that ``handle`` makes of each shard and the parcels delivered to it."""
        columns = self.columns

        def run(key, rows, arrived):
            shard = _open(key, rows, columns)
            return pa.concat_tables(handle(shard, Inbox(shard.number, arrived)))

        run.__name__ = handle.__name__
        return (
            self.rows.groupBy("shard")
            .cogroup(parcels.groupBy("stop"))
            .applyInArrow(run, schema)
        )

    def with_computed(
        self,
        parcels: DataFrame,
        compute: Callable[[Shard, Inbox], batches.Columns],
        schema: str,
    ) -> DataFrame:
        """The documents with the columns that ``compute`` makes of each shard and its parcels."""
        layout = batches.ddl_to_arrow_schema(schema)
        numbered = _build_column_aliases(self.columns)
        kept = {
            n: name for n, name in numbered.items() if name.lower() not in layout.names
        }

        def add_columns(shard, inbox):
            new = batches.to_record_batch(compute(shard, inbox), layout)
            columns = [*shard.rows.select(list(kept)).columns, *new.columns]
            return [pa.table(columns, [*kept, *layout.names])]

        add_columns.__name__ = compute.__name__
        fields = [self.rows.schema[name] for name in kept] + StructType.fromDDL(
            schema
        ).fields
        result = self.visit(parcels, add_columns, StructType(fields))
        return result.toDF(*kept.values(), *layout.names)


def _redistribute_hot_keys(
    dealt: DataFrame, floods: SideTable, n_shards: int
) -> DataFrame:
    """Deal the floods' rows by where they were read, and store them so that this cannot change."""
    shard = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n_shards))
    flooding = lookup_join(dealt, floods, ["digest"], "left_semi").withColumn(
        "shard", shard
    )
    return lookup_join(dealt, floods, ["digest"], "left_anti").unionByName(
        materialize(flooding)
    )


def _build_column_aliases(columns: list[str]) -> dict[str, str]:
    return {f"column_{at}": name for at, name in enumerate(columns)}


def _open(key: tuple[pa.Scalar], rows: pa.Table, columns: list[str]) -> Shard:
    names = {
        name.lower(): number for number, name in _build_column_aliases(columns).items()
    }
    in_order = rows.sort_by([("id", "ascending"), ("digest", "ascending")])
    return Shard(key[0].as_py(), in_order, names)

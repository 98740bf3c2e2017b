"""Shuffle a table into shards with a two-pass external shuffle.

The first pass scatters rows by seeded hashes into buckets small enough for one
task's memory; the second permutes each bucket with a seeded Fisher-Yates shuffle and
writes it. A row's shard depends only on its id and the number of shards
(highest random weight), so one more shard takes rows only into itself.

Rows with a null id or text are kept like any others. An empty table gives a folder
without shards, which ``read_shards`` reads as no rows.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET_BYTES = 32 << 20
PLACE_SCHEMA = "_bucket int, _position bigint, _shard int"
# Columns that say where a row lies.
PLACE = ("_shard", "_bucket", "_position")


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard whose hash with ``key`` is highest, from 0 to ``shards`` - 1."""
    weights = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.struct(F.xxhash64(F.lit(seed), key, s).alias("w"), s.alias("s")))
    return F.array_max(weights).s


def write_shards(df: DataFrame, folder: str, key: str, text: str, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write ``df`` to ``folder/_shard=<n>`` in random order. Besides its own columns
    each row has its ``_bucket`` and its ``_position`` there; ``text`` sizes the buckets.
    Columns of ``df`` with these names, or named ``_shard`` or ``_order``, are overwritten."""
    total = df.agg(F.sum(F.octet_length(text) + 64)).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    scattered = df.withColumns(
        {
            "_shard": shard_of(F.col(key), shards, seed),
            "_bucket": F.pmod(F.xxhash64(F.lit(seed + 1), F.col(key), F.col(text)), F.lit(buckets)).cast("int"),
            "_order": F.xxhash64(F.lit(seed + 2), F.col(key), F.col(text)),
        }
    )
    columns = [*df.columns, "_shard", "_bucket"]
    schema = scattered.select(*columns, F.lit(0).cast("long").alias("_position")).schema

    def shuffle(group, rows):
        # Arrival order varies between attempts; a fixed order first makes the shuffle repeatable.
        rows = rows.take(pa.compute.sort_indices(rows.column("_order")))
        shard, bucket = (x.as_py() for x in group)
        order = np.random.default_rng(zlib.crc32(f"{seed}:{shard}:{bucket}".encode())).permutation(rows.num_rows)
        return rows.select(columns).take(pa.array(order)).append_column("_position", pa.array(np.arange(rows.num_rows)))

    shuffled = scattered.groupBy("_shard", "_bucket").applyInArrow(shuffle, schema)
    shuffled.sortWithinPartitions("_shard", "_bucket", "_position").write.partitionBy("_shard").parquet(folder)


def read_shards(df: DataFrame, folder: str) -> DataFrame:
    """What ``write_shards`` wrote to ``folder`` from ``df``."""
    own = StructType([f for f in df.schema if f.name not in PLACE])
    places = StructType.fromDDL(PLACE_SCHEMA)
    return df.sparkSession.read.schema(StructType([*own, *places])).parquet(folder)


def slots(rows: DataFrame) -> DataFrame:
    """Rows read from a folder of shards with their ``shard`` and ``slot``, which counts
    from 0 in each shard. Select what is needed from the folder first: all columns are joined."""
    before = Window.partitionBy("_shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_shard", "_bucket").count()
    firsts = sizes.select("_shard", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    own = [c for c in rows.columns if c not in PLACE]
    return rows.join(firsts, ["_shard", "_bucket"]).select(
        *own, F.col("_shard").alias("shard"), (F.col("_first") + F.col("_position")).alias("slot")
    )

"""Exact top-k search by inner product, with distributed histogram selection.

Queries and candidates are packed into blocks, and every query block meets every
candidate block. Rather than sort scores, each pass counts them: a query's scores
fall into the bins of a histogram, summed over all blocks, and the bin that holds
the k-th highest is split further in the next pass until it is a single value. A last
pass keeps only scores that reach that value, and equal scores go to smaller ids.

Vectors are integers, so scores are exact; those beyond 2^62 in size count as
that limit. Vectors that are null or hold nulls take no part. A vector that is
shorter than others counts as ending in zeros. A query never finds its own id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .staging import staged

QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 4096
DIGIT_BITS = 11
LIMIT = (1 << 62) - 1


def quantized(vector, scale: int = 1024):
    """Column of floor(scale * x) for each component x of ``vector``; null where the
    vector is null or has a component that is null, infinite or not a number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def packed(vectors: DataFrame, size: int, width: int, purpose: str) -> DataFrame:
    """Store (``id``, ``vector``) rows as blocks of about ``size``: ids and a matrix of ``width`` columns."""

    def pack(batches):
        ids, rows = [], []

        def block():
            matrix = np.zeros((len(rows), width), "<i8")
            for i, row in enumerate(rows):
                matrix[i, : len(row)] = row
            order = np.argsort(np.array(ids, "<i8"), kind="stable")
            columns = [pa.array([x.tobytes()], pa.binary()) for x in (np.array(ids, "<i8")[order], matrix[order])]
            return pa.RecordBatch.from_arrays(columns, ["ids", "matrix"])

        for batch in batches:
            for i, row in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(i)
                rows.append(row.values.to_numpy())
                if len(ids) == size:
                    yield block()
                    ids, rows = [], []
        if ids:
            yield block()

    blocks = -(-vectors.count() // size)
    return staged(vectors.repartition(max(1, blocks)).mapInArrow(pack, "ids binary, matrix binary"), purpose)


def products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products; floating-point matrices serve while they hold them exactly."""
    largest = int(np.abs(queries.astype("f8")).max()) * int(np.abs(candidates.astype("f8")).max()) * max(queries.shape[1], 1)
    if largest < 1 << 53:
        return (queries.astype("f8") @ candidates.astype("f8").T).astype("i8")
    exact = queries.astype(object) @ candidates.astype(object).T
    return np.clip(exact, -LIMIT, LIMIT).astype("i8")


def _scored(row: dict, low: int):
    """A pair of blocks: query ids, candidate ids, scores, scores counted from ``low``, and which to leave out."""
    own, ids = (np.frombuffer(row[name], "<i8") for name in ("ids", "candidate_ids"))
    if not row["matrix"]:
        scores = np.zeros((len(own), len(ids)), "i8")
    else:
        queries = np.frombuffer(row["matrix"], "<i8").reshape(len(own), -1)
        scores = products(queries, np.frombuffer(row["candidates"], "<i8").reshape(len(ids), -1))
    height = scores.astype("u8") - np.uint64(low % (1 << 64))
    return own, ids, scores, height, own[:, None] == ids[None, :]


def _count_digits(low: int, shift: int):
    """Count, for each query, scores that share the digits found so far by their next
    digit. Bins below a block's own share of the k highest cannot matter and are left out."""

    def count(batches):
        for batch in batches:
            for row in batch.to_pylist():
                own, _, _, height, same = _scored(row, low)
                prefix, need = np.array(row["prefix"], "u8"), np.array(row["need"])
                digits = height >> np.uint64(shift)
                inside = (digits >> np.uint64(DIGIT_BITS) == prefix[:, None]) & ~same
                bins = (digits & np.uint64((1 << DIGIT_BITS) - 1)).astype("i8") + (np.arange(len(own)) << DIGIT_BITS)[:, None]
                counts = np.bincount(bins[inside], minlength=len(own) << DIGIT_BITS).reshape(len(own), -1)
                above = counts[:, ::-1].cumsum(1)[:, ::-1] - counts
                slot, digit = np.nonzero((counts > 0) & (above < need[:, None]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["block"]] * len(slot), pa.int64()), pa.array(slot), pa.array(digit), pa.array(counts[slot, digit])],
                    ["block", "slot", "digit", "n"],
                )

    return count


def _reach(low: int):
    """Keep each query's scores above its k-th highest, and of those equal to it as
    many as are needed, smallest ids first."""

    def reach(batches):
        for batch in batches:
            for row in batch.to_pylist():
                own, ids, scores, height, same = _scored(row, low)
                least, need = np.array(row["prefix"], "u8")[:, None], np.array(row["need"])[:, None]
                equal = (height == least) & ~same
                keep = ((height > least) & ~same) | (equal & (equal.cumsum(1) <= need))
                q, c = np.nonzero(keep)
                yield pa.RecordBatch.from_arrays([pa.array(own[q]), pa.array(ids[c]), pa.array(scores[q, c])], ["query_id", "id", "score"])

    return reach


def top_matches(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query, as
    (query_id, rank, id, score). Both frames have an integer ``id`` and an array of
    integers ``vector``. Work grows with queries times candidates."""
    queries, candidates = (df.select(F.col("id").cast("long"), "vector").where("id IS NOT NULL AND vector IS NOT NULL") for df in (queries, candidates))
    norm = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    widest, longest = queries.union(candidates).agg(F.max(F.size("vector")), F.max(norm)).first()
    reach = min(LIMIT, int(longest or 0) + int((longest or 0) * 1e-9) + 1)
    blocks = packed(queries, QUERY_BLOCK, widest or 0, "query-blocks").withColumn("block", F.monotonically_increasing_id())
    blocks = staged(blocks, "query-blocks")
    others = packed(candidates, CANDIDATE_BLOCK, widest or 0, "candidate-blocks").toDF("candidate_ids", "candidates")

    slots = F.sequence(F.lit(0), (F.octet_length("ids") / 8 - 1).cast("int"))
    state = blocks.select("block", F.transform(slots, lambda _: F.lit(0).cast("long")).alias("prefix"), F.transform(slots, lambda _: F.lit(k).cast("long")).alias("need"))
    shift = -(-(2 * reach).bit_length() // DIGIT_BITS) * DIGIT_BITS
    while shift:
        shift -= DIGIT_BITS
        counted = others.crossJoin(blocks.join(state, "block")).mapInArrow(_count_digits(-reach, shift), "block bigint, slot bigint, digit bigint, n bigint")
        histogram = counted.groupBy("block", "slot", "digit").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("block", "slot").orderBy(F.desc("digit"))
        above = histogram.withColumn("above", F.sum("n").over(down) - F.col("n"))
        old = state.select("block", F.posexplode(F.arrays_zip("prefix", "need")).alias("slot", "was"))
        found = (
            old.join(above, ["block", "slot"], "left")
            .where("above IS NULL OR above < was.need")
            .groupBy("block", "slot", "was")
            .agg(F.min("digit").alias("digit"), F.max("above").alias("above"))
            .select(
                "block",
                F.struct(
                    "slot",
                    (F.col("was.prefix") * (1 << DIGIT_BITS) + F.coalesce("digit", F.lit(0))).alias("prefix"),
                    (F.col("was.need") - F.coalesce("above", F.lit(0))).alias("need"),
                ).alias("now"),
            )
        )
        gathered = found.groupBy("block").agg(F.sort_array(F.collect_list("now")).alias("now"))
        state = staged(gathered.select("block", F.col("now.prefix").alias("prefix"), F.col("now.need").alias("need")), "kth-scores")

    kept = others.crossJoin(blocks.join(state, "block")).mapInArrow(_reach(-reach), "query_id bigint, id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")

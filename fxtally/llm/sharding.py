"""Cut a corpus into shards of nearly equal size that never part equal texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtally.llm.common import running_sum


def _reach(ends: np.ndarray, capacity: int, shards: int) -> np.ndarray:
    """Where each shard ends when every one takes groups until `capacity`."""
    at, cuts = 0, []
    for _ in range(shards):
        held = ends[at - 1] if at else 0
        at = int(np.searchsorted(ends, held + capacity, side="right"))
        cuts.append(at)
    return np.array(cuts)


def minimax_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Cut `sizes` into at most `shards` runs whose largest sum is as small as can be.

    Returns the index at which every shard but the first begins.  The smallest
    capacity is found by binary search; a greedy pass tells whether a capacity
    suffices.  Within that capacity each cut then goes as near to an equal
    share of the rest as the shards still to fill allow.
    """
    if not len(sizes):
        return [0] * (shards - 1)
    ends = np.cumsum(sizes)
    total = int(ends[-1])
    low, high = max(int(sizes.max()), -(-total // shards)), total
    while low < high:
        middle = (low + high) // 2
        if _reach(ends, middle, shards)[-1] >= len(sizes):
            high = middle
        else:
            low = middle + 1
    # latest[k]: the smallest index from which k shards can hold all that follows
    latest = len(sizes) - _reach(np.cumsum(sizes[::-1]), low, shards)
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        held = int(ends[at - 1]) if at else 0
        most = int(np.searchsorted(ends, held + low, side="right"))
        aim = held + (total - held) / (left + 1)
        near = int(np.searchsorted(ends, aim))
        if near < len(ends) and ends[near] - aim <= aim - (ends[near - 1] if near else 0):
            near += 1
        at = min(max(near, int(latest[left - 1]), at), most)
        cuts.append(at)
    return cuts


def shard_by_size(docs: DataFrame, shards: int, slices: int = 1 << 16, row_bytes: int = 16) -> DataFrame:
    """Assign each document a shard and a place in it; equal texts share a shard.

    A document's size is the UTF-8 length of its text plus `row_bytes`; a null
    text counts as empty.  Texts are ordered by hash and gathered to `slices`
    atomic groups, whose sizes (at most `slices` numbers, whatever the input)
    decide the cuts on Spark's driver.  Places run from 0 without gaps.
    Returns doc_id, size, text_crc32, shard, slot.  An empty table gives an
    empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(row_bytes)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(slices)).cast("int").alias("_slice"),
    ).checkpoint()
    sizes = np.zeros(slices, dtype=np.int64)
    for piece, size in rows.groupBy("_slice").agg(F.sum("size")).collect():
        sizes[piece] = size
    shard = F.lit(0)
    for cut in minimax_cuts(sizes, shards):
        shard = shard + (F.col("_slice") >= cut).cast("int")
    placed = running_sum(rows.select("doc_id", "size", "text_crc32", shard.alias("shard")), "shard", F.col("doc_id"), F.lit(1), "slot")
    return placed.select("doc_id", "size", "text_crc32", "shard", "slot")

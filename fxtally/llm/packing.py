"""Pack documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared lengths).  Pieces go, longest first, to the open sequence that has
room under every capacity and suits them best.  All pieces of one length are
alike, so sequences are chosen for counts of lengths, at most as many numbers
as a sequence has tokens, and Spark then deals the pieces out to the places
chosen.  The work on Spark's driver depends on the sequence length alone.

Documents in training order are packed stretch by stretch instead, so that
the sequences keep that order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtally.llm.common import ordered_sum, running_sum, stored_order
from fxtally.llm.token_ids import word_ids


class Capacity(NamedTuple):
    """What a sequence holds at most; the defaults let only tokens bind."""

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 * 4096


class Run(NamedTuple):
    """Where the pieces of `length` numbered from `first` on go: `each` to a sequence."""

    length: int
    first: int
    last: int
    each: int
    sequence_id: int
    place: int


def best_fit(counts: np.ndarray, capacity: Capacity = Capacity(), weights: tuple[float, float, float] = (1.0, 0.1, 0.1), score: str = "norm") -> list[Run]:
    """Choose sequences for counts[n] pieces of n tokens each.

    Open sequences with the same room are kept as one group.  The best group
    has the smallest weighted norm of the room left after the piece ("norm")
    or the largest weighted dot product of room and piece ("dot").  It takes
    as many pieces as fit, which is what best-fit does one by one.
    """
    full, weigh = np.array(capacity, dtype=np.float64), np.array(weights)
    room = np.empty((0, 3))
    ids, many = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    runs, opened = [], 0
    for length in (np.flatnonzero(counts[1:]) + 1)[::-1].tolist():
        need = np.array([length, 1, length * length], dtype=np.float64)
        if (need > full).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of an empty sequence")
        done, total = 0, int(counts[length])
        while done < total:
            fits = np.flatnonzero((room >= need).all(axis=1))
            if len(fits):
                left = (room[fits] - need) / full
                value = -(weigh * left**2).sum(axis=1) if score == "norm" else (weigh * room[fits] / full * need / full).sum(axis=1)
                at = int(fits[np.argmax(value)])
            else:
                each = int((full // need).min())
                at, fresh = len(ids), max(1, (total - done) // each)
                room, ids, many = np.vstack([room, full]), np.append(ids, opened), np.append(many, fresh)
                opened += fresh
            each = int((room[at] // need).min())
            taken = min(int(many[at]), (total - done) // each)
            if not taken:
                taken, each = 1, total - done
            runs.append(Run(length, done, done + taken * each, each, int(ids[at]), int(full[0] - room[at][0])))
            done += taken * each
            rest = int(many[at]) - taken
            if rest:  # the group's other sequences keep their room
                room, ids, many = np.vstack([room, room[at]]), np.append(ids, ids[at] + taken), np.append(many, rest)
            room[at], many[at] = room[at] - each * need, taken
        open_ = (room[:, 0] >= 1) & (room[:, 1] >= 1)
        room, ids, many = room[open_], ids[open_], many[open_]
    return runs


def token_pieces(docs: DataFrame, definition: str, end_id: int = 1, longest: int = 4096, keep_ids: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Tokenise documents, end each with `end_id` and cut the longer ones.

    A null text counts as empty and gives the end token alone.  Only documents
    above `longest` tokens are cut; all their pieces but the last are full.
    Returns doc_id, piece, start, length, ids_crc32 and, if asked for, the ids
    and the documents' columns named in `keep`.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = word_ids(shared.value).__getitem__
        for batch in batches:
            rows = []
            for doc_id, text, *kept in zip(batch["doc_id"], batch["text"], *[batch[k] for k in keep]):
                ids = b"".join(map(ids_of, text.encode().split())) + end
                for piece, at in enumerate(range(0, len(ids), 4 * longest)):
                    part = ids[at : at + 4 * longest]
                    row = (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), *kept)
                    rows.append((*row, np.frombuffer(part, "<u4").astype("int32")) if keep_ids else row)
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": batch["doc_id"].dtype})

    kind = docs.select("doc_id").dtypes[0][1]
    others = "".join(f", {name} {of}" for name, of in docs.select(*keep).dtypes)
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long{others}" + ", ids array<int>" * keep_ids
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *keep, *["ids"] * keep_ids]
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *keep).mapInPandas(cut, schema)


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), **options) -> DataFrame:
    """Add sequence_id and offset to checkpointed pieces with doc_id, piece and length.

    Sequences are filled from offset 0 without gaps and without overlap.  An
    empty table gives an empty result.
    """
    counts = np.zeros(capacity.tokens + 1, dtype=np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    runs = best_fit(counts, capacity, **options)
    chosen = pieces.sparkSession.createDataFrame(runs, "length long, _first long, _last long, _each long, _sequence long, _place long")
    ranked = running_sum(pieces, "length", F.struct("doc_id", "piece"), F.lit(1), "_rank")
    # a few runs for each length, so their table is small whatever the input
    placed = ranked.join(F.broadcast(chosen), "length").where("_rank >= _first and _rank < _last")
    nth = F.col("_rank") - F.col("_first")
    return placed.withColumns(
        {"sequence_id": F.col("_sequence") + F.floor(nth / F.col("_each")), "offset": F.col("_place") + nth % F.col("_each") * F.col("length")}
    ).select(*pieces.columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, definition: str, capacity: Capacity = Capacity(), keep_ids: bool = False) -> DataFrame:
    """Tokenise and pack documents: one row per piece with its sequence and offset."""
    return pack(token_pieces(docs, definition, longest=capacity.tokens, keep_ids=keep_ids).checkpoint(), capacity)


def pack_stretch(length: np.ndarray, capacity: Capacity = Capacity(), **options) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece of a stretch, given their lengths in training order.

    Sequences are numbered by the mean place of their pieces in that order.
    """
    sequence, offset = np.empty(len(length), dtype=np.int64), np.empty(len(length), dtype=np.int64)
    order = np.argsort(length, kind="stable")
    counts = np.bincount(length, minlength=capacity.tokens + 1)
    begins = np.cumsum(counts) - counts
    for run in best_fit(counts, capacity, **options):
        nth = np.arange(run.last - run.first)
        at = order[begins[run.length] + run.first + nth]
        sequence[at], offset[at] = run.sequence_id + nth // run.each, run.place + nth % run.each * run.length
    middle = np.bincount(sequence, weights=np.arange(len(length))) / np.bincount(sequence)
    number = np.empty(len(middle), dtype=np.int64)
    number[np.argsort(middle, kind="stable")] = np.arange(len(middle))
    return number[sequence], offset


def pack_in_order(docs: DataFrame, definition: str, capacity: Capacity = Capacity(), stretch: int = 64, **options) -> DataFrame:
    """Tokenise and pack documents that are in training order, so that sequences keep it.

    The order is that of the rows as stored.  It is cut into stretches of
    `stretch` sequences' tokens; each is packed by itself, and sequences are
    numbered from the first stretch on.  A document thus moves by one stretch at most, and the copies
    of a document, which the mix spreads over the training, stay apart.
    """
    file, row = stored_order(docs)
    placed = docs.select("doc_id", "text", file.alias("_file"), row.alias("_row"))
    pieces = token_pieces(placed, definition, longest=capacity.tokens, keep=("_file", "_row")).checkpoint()
    names = [c for c in pieces.columns if c not in ("_file", "_row")]
    reach = stretch * capacity.tokens
    parts = pieces.withColumn("_part", F.struct("_file", F.shiftright("_row", 12).alias("block")))
    ranked = ordered_sum(parts, "_part", F.struct("_row", "piece"), F.col("length"), "_before")

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["_before"])
        group["sequence_id"], group["offset"] = pack_stretch(group["length"].to_numpy(), capacity, **options)
        return group.drop(columns="_before")

    kinds = ", ".join(f"{name} {kind}" for name, kind in pieces.select(*names).dtypes)
    stretches = ranked.select(*names, "_before", F.floor(F.col("_before") / reach).alias("_stretch")).groupBy("_stretch")
    packed = stretches.applyInPandas(place, f"{kinds}, _stretch long, sequence_id long, offset long").checkpoint()
    sizes = packed.groupBy("_stretch").agg((F.max("sequence_id") + 1).alias("_n")).withColumn("_part", F.shiftright("_stretch", 12))
    firsts = ordered_sum(sizes, "_part", F.col("_stretch"), F.col("_n"), "_first").select("_stretch", "_first")
    return packed.join(firsts, "_stretch").select(*names, (F.col("_first") + F.col("sequence_id")).alias("sequence_id"), "offset")

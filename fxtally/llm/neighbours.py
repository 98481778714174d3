"""Nearest neighbours through learned partitions.

A neighbour graph of a bounded sample is cut into parts of equal size that
keep neighbours together.  A small classifier learns from it how likely a
vector's neighbours lie in each part.  All vectors are then filed under their
likeliest part, and a query looks into the several likeliest for it, where
true distances decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class Router(NamedTuple):
    """One hidden layer that gives each part's probability for a vector."""

    centre: np.ndarray
    scale: float
    inner: np.ndarray
    outer: np.ndarray

    def hidden(self, vectors: np.ndarray) -> np.ndarray:
        x = np.column_stack([(vectors - self.centre) / self.scale, np.ones(len(vectors))])
        return np.column_stack([np.maximum(x @ self.inner, 0), x])

    def odds(self, vectors: np.ndarray) -> np.ndarray:
        logits = self.hidden(vectors) @ self.outer
        out = np.exp(logits - logits.max(axis=1, keepdims=True))
        return out / out.sum(axis=1, keepdims=True)


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The k nearest other rows of each row, by blocks of squared distances."""
    norms = (vectors**2).sum(axis=1)
    out = np.empty((len(vectors), k), dtype=np.int64)
    for at in range(0, len(vectors), 512):
        far = norms - 2 * vectors[at : at + 512] @ vectors.T
        far[np.arange(len(far)), np.arange(at, at + len(far))] = np.inf
        out[at : at + 512] = np.argpartition(far, k - 1, axis=1)[:, :k]
    return out


def balanced_parts(graph: np.ndarray, start: np.ndarray, parts: int, slack: float = 0.05, rounds: int = 20) -> np.ndarray:
    """Cut a neighbour graph into parts of at most (1 + slack) times the mean size.

    `start` gives each node's first liking for each part.  In every round each
    node prefers the part with most of its neighbours, both ways; the
    strongest preferences are served first while the part has room.
    """
    nodes = len(graph)
    room = int(np.ceil(nodes / parts * (1 + slack)))
    source, target = np.repeat(np.arange(nodes), graph.shape[1]), graph.ravel()
    liking, part = start, None
    for _ in range(rounds):
        held = np.zeros(parts, dtype=np.int64)
        after = np.full(nodes, -1)
        choices = np.argsort(-liking, axis=1, kind="stable")
        for rank in range(parts):
            free = np.flatnonzero(after < 0)
            if not len(free):
                break
            wish = choices[free, rank]
            order = np.lexsort((-liking[free, wish], wish))
            place = np.arange(len(free)) - np.searchsorted(wish[order], wish[order])
            served = order[place < room - held[wish[order]]]
            after[free[served]] = wish[served]
            held += np.bincount(wish[served], minlength=parts)
        if part is not None and (after == part).all():
            break
        part = after
        liking = np.zeros((nodes, parts))
        np.add.at(liking, (source, part[target]), 1.0)
        np.add.at(liking, (target, part[source]), 1.0)
        liking[np.arange(nodes), part] += 0.5
    return part


def fit_router(vectors: np.ndarray, parts: int = 16, k: int = 10, width: int = 64, epochs: int = 30, rate: float = 3e-3) -> Router:
    """Learn which parts hold the neighbours of a vector, from a sample."""
    draw = np.random.default_rng(0)
    vectors = vectors.astype(np.float64)
    parts = max(1, min(parts, len(vectors) // (2 * k)))
    centre, scale = vectors.mean(axis=0), float(vectors.std()) or 1.0
    size = vectors.shape[1]
    router = Router(centre, scale, draw.normal(0, np.sqrt(2 / size), (size + 1, width)), np.zeros((width + size + 1, parts)))
    if parts == 1:
        return router
    graph = neighbour_graph(vectors, k)
    seeds = vectors[draw.choice(len(vectors), parts, replace=False)]
    for _ in range(10):
        near = ((seeds**2).sum(axis=1) - 2 * vectors @ seeds.T).argmin(axis=1)
        seeds = np.array([vectors[near == p].mean(axis=0) if (near == p).any() else seeds[p] for p in range(parts)])
    part = balanced_parts(graph, 2 * vectors @ seeds.T - (seeds**2).sum(axis=1), parts)
    wanted = np.zeros((len(vectors), parts))
    np.add.at(wanted, (np.repeat(np.arange(len(vectors)), k), part[graph.ravel()]), 1 / (k + 1))
    wanted[np.arange(len(vectors)), part] += 1 / (k + 1)
    weights = [router.inner, router.outer]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        order = draw.permutation(len(vectors))
        for at in range(0, len(order), 256):
            rows = order[at : at + 256]
            hidden = router.hidden(vectors[rows])
            error = (router.odds(vectors[rows]) - wanted[rows]) / len(rows)
            back = (error @ router.outer[:width].T) * (hidden[:, :width] > 0)
            step += 1
            for i, slope in enumerate((hidden[:, width:].T @ back, hidden.T @ error)):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                weights[i] -= rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return router


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[pd.DataFrame]:
    """Each query's k nearest rows by true distance, ties to the smaller id.

    Matrix products find all rows that rounding leaves in question; their
    distances are then taken from the vectors themselves.
    """
    norms = (vectors**2).sum(axis=1)
    for at in range(0, len(queries), 128):
        some, own = queries[at : at + 128], query_ids[at : at + 128]
        far = norms + (some**2).sum(axis=1)[:, None] - 2 * some @ vectors.T
        far[own[:, None] == ids] = np.inf
        last = np.partition(far, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        sure = 1e-9 * (norms.max() + (some**2).sum(axis=1))
        found = []
        for row, bound in enumerate(last + sure):
            near = np.flatnonzero((far[row] <= bound) & (far[row] < np.inf))
            score = np.sqrt(((vectors[near] - some[row]) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], score))[:k]
            found.append(pd.DataFrame({"query_id": own[row], "vec_id": ids[near[best]], "score": score[best]}))
        yield pd.concat(found)


def parts_to_search(odds: np.ndarray, rows: np.ndarray, k: int, coverage: float) -> list[np.ndarray]:
    """The likeliest parts of each query, down to where they hold `coverage` of its neighbours.

    `odds` has a line for each query and `rows` each part's number of rows.
    A query looks into further parts until it has met k others.
    """
    order = np.argsort(-odds, axis=1, kind="stable").astype(np.int32)
    likely, held = np.take_along_axis(odds, order, axis=1), rows[order]
    wanted = (np.cumsum(likely, axis=1) - likely < coverage) | (np.cumsum(held, axis=1) - held <= k)
    return [line[:n] for line, n in zip(order, wanted.sum(axis=1))]


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with a vec_id whose embedding has finite components only, not all of them zero."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & F.coalesce(sound & F.exists("embedding", lambda x: x != 0), F.lit(False)))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, parts: int | None = None, coverage: float = 0.97, sample: int = 10_000, block: int = 1 << 14
) -> DataFrame:
    """For each query the k nearest vectors found: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding; a query is no neighbour of itself.
    The score is the Euclidean distance in double precision.  The router is
    fitted on `sample` vectors, those first in the order of a hash; every
    usable vector is filed.  Vectors of another length than most of the
    sample's take no part.  Parts and the queries that come to them are cut
    into blocks of about `block` rows, so a part may hold any number.

    A query looks into as many parts as the router needs to expect `coverage`
    of its neighbours there: one or two if vectors form clusters, most of them
    if they form none.  `parts` grows with the table by default, one for each
    2^18 vectors from 32 to 256, and the sample has at least 80 vectors a part.
    """
    parts = parts or min(256, max(32, vectors.count() >> 18))
    sample = max(sample, 80 * parts)
    vectors, queries = usable(vectors), usable(queries)
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toPandas()["embedding"]
    lengths = rows.map(len)
    length = int(lengths.mode().iloc[0]) if len(rows) else 0
    router = fit_router(np.stack(rows[lengths == length].to_numpy()), parts) if length else None
    shared = vectors.sparkSession.sparkContext.broadcast(tuple(router) if router else None)

    def routed(table: DataFrame, choose: Callable[[np.ndarray], list[np.ndarray]]) -> tuple[DataFrame, dict[int, int]]:
        """The table's rows under each part chosen for them, and how many rows every part got."""

        def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                odds = Router(*shared.value).odds(np.stack(batch["embedding"].to_numpy()).astype(np.float64))
                yield batch.assign(parts=choose(odds))

        fitting = table.where(F.size("embedding") == length)
        held = fitting.mapInPandas(route, "vec_id long, embedding array<double>, parts array<int>")
        held = held.select("vec_id", "embedding", F.explode("parts").alias("part")).checkpoint()
        return held, {r["part"]: r["count"] for r in held.groupBy("part").count().collect()}

    filed, rows_of = routed(vectors, lambda odds: list(odds.argmax(axis=1).astype(np.int32)[:, None]))
    held = np.array([rows_of.get(p, 0) for p in range(router.outer.shape[1] if router else 0)])
    asked, queries_of = routed(queries, lambda odds: parts_to_search(odds, held, k, coverage))
    blocks = [{part: -(-n // block) for part, n in counts.items()} for counts in (rows_of, queries_of)]
    cuts = filed.sparkSession.createDataFrame([(p, n, blocks[1][p]) for p, n in blocks[0].items() if p in blocks[1]], "part int, rows int, columns int")
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    filed = filed.join(F.broadcast(cuts), "part").select("vec_id", "embedding", "part", own("rows").alias("row"), every("columns").alias("column"))
    asked = asked.join(F.broadcast(cuts), "part").select("vec_id", "embedding", "part", own("columns").alias("column"), every("rows").alias("row"))

    def search(some: pd.DataFrame, all_: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        if some.empty or all_.empty:
            return empty
        columns = [f(t) for t in (some, all_) for f in (lambda t: np.stack(t["embedding"].to_numpy()), lambda t: t["vec_id"].to_numpy())]
        return pd.concat([empty, *nearest_in_block(*columns, k)])

    keys = ("part", "row", "column")
    found = asked.groupBy(*keys).cogroup(filed.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

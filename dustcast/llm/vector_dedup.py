"""Embedding near-dedup with a small-world graph per shard.

Vectors with equal labels are dealt into shards, each shard gets a graph, and every shard's
vectors query their own graph and those of the shards before it.  A query's beam widens while
it is full of matches, and all beams widen until an audit against exact search passes.  Cosines
of what is found are computed again in double precision, and linked vectors are united.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dustcast.llm.components import components
from dustcast.llm.small_world import SmallWorld
from dustcast.llm.text import read_table
from dustcast.session import stored

SHARD = 8192
BEAM = 32
# Queries whose beam reaches this part of a shard are compared with all of it.
DENSE = 8
# An audit compares this many queries of each pair of shards with exact search.
AUDITED, RECALL = 128, 0.99
SHARD_SCHEMA = "label int, dims int, shard int, ids array<long>, copies array<long>, vectors binary, layers array<binary>"


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)  # squares of tiny or huge values stay finite
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _build(shard: pa.Table) -> pa.Table:
    first = {name: shard.column(name)[0].as_py() for name in ("label", "dims", "shard")}
    order = np.random.default_rng(3).permutation(shard.num_rows)
    shard = shard.take(pa.array(order))
    vectors = _unit(np.array(shard.column("vector").to_pylist(), float).reshape(shard.num_rows, -1))
    graph = SmallWorld(vectors)
    row = first | {"ids": shard.column("id").to_pylist(), "copies": shard.column("copies").to_pylist(),
                   "vectors": vectors.tobytes(), "layers": [layer.tobytes() for layer in graph.layers]}
    types = [pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.binary())]
    return pa.table({name: pa.array([value], t) for (name, value), t in zip(row.items(), types)})


def find_links(graph: SmallWorld, vectors: np.ndarray, queries: np.ndarray, least: float, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """(query, node) of the pairs found with a cosine of at least ``least`` in double precision."""
    audited = np.random.default_rng(5).permutation(len(queries))[:AUDITED]
    due = (queries[audited] @ vectors.T >= least).sum(1)
    while True:
        found, waiting, width = [], np.arange(len(queries)), min(beam, len(vectors))
        while len(waiting):
            full = []
            for part in np.split(waiting, range(512, len(waiting), 512)):
                if DENSE * width >= len(vectors):  # the walk would meet most of the shard anyway
                    row, column = np.nonzero(queries[part] @ vectors.T >= least)
                    found.append((part[row], column))
                    continue
                ids, _ = graph.search(queries[part].astype(np.float32), width)
                cosines = np.einsum("ijk,ik->ij", vectors[ids], queries[part])
                hit = (ids >= 0) & (cosines >= least)
                again = hit.all(1) & (width < len(vectors))
                full.append(part[again])
                row, column = np.nonzero(hit & ~again[:, None])
                found.append((part[row], ids[row, column]))
            waiting, width = np.concatenate([np.zeros(0, int), *full]), min(2 * width, len(vectors))
        query, node = (np.concatenate(side) for side in zip(*found))
        if np.bincount(query, minlength=len(queries))[audited].sum() >= RECALL * due.sum() or beam >= len(vectors):
            return query, node
        beam *= 2


def _links(least: float, beam: int):
    """(id, n_links, peer): links of each vector within a pair of shards, copies counted, and the
    least id that they lead to."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                own, other = (np.frombuffer(pair[name]).reshape(-1, pair["dims"]) for name in ("vectors", "queries"))
                layers = [np.frombuffer(layer, np.int32) for layer in pair["layers"]]
                sizes = [len(own)]
                while len(sizes) < len(layers):
                    sizes.append(sizes[-1] // 16)
                graph = SmallWorld(own, [layer.reshape(size, -1) for layer, size in zip(layers, sizes)])
                query, node = find_links(graph, own, other, least, beam)
                same = pair["shard"] == pair["query_shard"]
                if same:  # a link found from either side counts for both
                    low, high = np.minimum(query, node), np.maximum(query, node)
                    query, node = np.unique(np.stack([high, low])[:, low < high], axis=1)
                    ids, copies, shift = pair["ids"], np.array(pair["copies"]), 0
                else:
                    ids, copies, shift = pair["ids"] + pair["query_ids"], np.array(pair["copies"] + pair["query_copies"]), len(own)
                ids, query = np.array(ids), query + shift
                n_links = np.bincount(query, copies[node], len(ids)) + np.bincount(node, copies[query], len(ids))
                peer, before = ids.copy(), None
                while before is None or (before != peer).any():
                    before = peer.copy()
                    np.minimum.at(peer, query, before[node])
                    np.minimum.at(peer, node, before[query])
                some = np.flatnonzero(n_links)
                yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(n_links[some].astype(np.int64)), pa.array(peer[some])],
                                                 ["id", "n_links", "peer"])
    return linked


def link_vectors(vectors: DataFrame, least: float, id_col: str = "vec_id", shard: int = SHARD, beam: int = BEAM) -> DataFrame:
    """(id, n_links, component_id) for every row of ``vectors`` (id, embedding, label).

    Vectors are linked when their labels are equal and their cosine is at least ``least``.  A null
    label links with nothing, nor does a vector that is null, empty, zero or holds a null or
    non-finite value, or one of another length.  Equal vectors are searched once and count as
    links of each other.  ``component_id`` is the smallest id that links lead to.  An empty table
    gives an empty result; other columns are not read.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), "label", F.col("embedding").cast("array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    valid = (F.col("label").isNotNull() & F.forall("vector", lambda x: F.coalesce(finite(x), F.lit(False)))
             & F.exists("vector", lambda x: x != 0))
    rows = rows.withColumn("key", F.when(valid, F.struct("label", F.transform("vector", lambda x: x + F.lit(0.0)).alias("vector"))))
    classes = stored(rows.where("key IS NOT NULL").groupBy("key").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "equal-vectors")
    distinct = classes.select("key.label", F.size("key.vector").alias("dims"), F.col("first_id").alias("id"), "copies", "key.vector")

    shards = distinct.groupBy("label", "dims").agg(F.ceil(F.count(F.lit(1)) / shard).cast("int").alias("shards"))
    dealt = distinct.join(shards, ["label", "dims"]).withColumn("shard", F.pmod(F.xxhash64("id"), "shards").cast("int")).drop("shards")
    graphs = stored(dealt.select(F.col("label").cast("int"), "dims", "shard", "id", "copies", "vector")
                    .groupBy("label", "dims", "shard").applyInArrow(_build, SHARD_SCHEMA), "vector-graphs")
    queries = graphs.select("label", "dims", F.col("shard").alias("query_shard"), F.col("ids").alias("query_ids"),
                            F.col("copies").alias("query_copies"), F.col("vectors").alias("queries"))
    pairs = graphs.join(queries, ["label", "dims"]).where("shard <= query_shard")
    links = stored(pairs.repartition("label", "dims", "shard", "query_shard")
                   .mapInArrow(_links(least, beam), "id long, n_links long, peer long"), "vector-links")
    groups = components(links.select("id", "peer"))
    counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    found = (classes.join(counts, F.col("first_id") == F.col("id"), "left").drop("id")
             .join(groups, F.col("first_id") == F.col("node"), "left")
             .select("key", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first_id").alias("component_id")))
    return (rows.join(stored(found, "linked-vectors"), "key", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id")))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every embedding at a cosine of 0.98; the smallest id stays."""
    found = link_vectors(read_table(spark, folder, "embeddings"), least=0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))

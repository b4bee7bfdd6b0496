"""MinHash near-dedup by an inverted join on signature coordinates.

Each text's set of word shingles gives a signature of 32 coordinates; two texts agree in a
coordinate with a probability equal to their similarity.  Texts are posted under their
(coordinate, value) pairs and collisions are counted:

* texts with equal sets form a class at once, and only one of them is posted;
* a pair has to agree in a number of coordinates (see ``least_matches``), so it shares at least one of the rarest pairs of
  either text, and only that prefix is posted.  Values that many texts share, such as those from
  a common passage, are skipped this way;
* texts that agree often enough end up in one candidate cluster, within which the full shingle
  sets are compared.

Only links that join separate groups leave a task, never all pairs, and large groups are compared
in blocks (see ``cells``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dustcast.llm.cells import in_cells, runs
from dustcast.llm.components import components
from dustcast.operators.membership import key_bitmap, probably_in
from dustcast.llm.shingles import mix, shingle_sets, text_batches
from dustcast.llm.text import read_table
from dustcast.session import stored

SHINGLE = 5
COORDINATES = 32
# Share of pairs just at the wanted similarity that may be missed.
MISSED = 1e-5
_FACTORS = np.random.default_rng(11).integers(1, 2**63, COORDINATES, np.uint64) * np.uint64(2) + np.uint64(1)


def least_matches(percent: int, missed: float = MISSED) -> int:
    """The highest number of equal coordinates that pairs at a similarity of ``percent`` fall short
    of with a probability of at most ``missed``."""
    p, below = percent / 100, 0.0
    for n in range(COORDINATES + 1):
        below += comb(COORDINATES, n) * p**n * (1 - p) ** (COORDINATES - n)
        if below > missed:
            return max(1, n)
    return COORDINATES


def signatures(docs: DataFrame, id_col: str = "doc_id", shingle: int = SHINGLE) -> DataFrame:
    """(id, n_shingles, set_a, set_b, signature): ``set_a`` and ``set_b`` identify the set."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_batches(batches):
            sets = list(shingle_sets(texts, shingle))
            sizes = np.array([len(s) for s in sets])
            some = np.flatnonzero(sizes)
            out = np.zeros((len(ids), COORDINATES), np.int32)
            digests = np.zeros((2, len(ids)), np.int64)
            if len(some):
                every = np.concatenate([sets[i] for i in some])
                starts = np.cumsum([0, *sizes[some][:-1]])
                for k, factor in enumerate(_FACTORS):
                    out[some, k] = (np.minimum.reduceat(every * factor, starts) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                digests[0, some] = np.add.reduceat(every, starts).view(np.int64)
                digests[1, some] = np.add.reduceat(mix(every), starts).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1, dtype=np.int32) * COORDINATES), pa.array(out.ravel()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests[0]), pa.array(digests[1]), lists],
                ["id", "n_shingles", "set_a", "set_b", "signature"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"))
    return texts.mapInArrow(signed, "id long, n_shingles long, set_a long, set_b long, signature array<int>")


def postings(signed: DataFrame, matches: int) -> DataFrame:
    """(token, n, id, signature): each text under the rarest of its shared coordinate values, as
    many as it takes to meet every text that agrees with it in ``matches`` of them."""
    tokens = signed.select("id", F.posexplode("signature")).select("id", F.xxhash64("pos", "col").alias("token"))
    shared = stored(tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-coordinates")
    own = (probably_in(tokens, F.col("token"), key_bitmap(shared, F.col("token"))).join(shared, "token")
           .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "token"))).alias("tokens"))
           .where(F.size("tokens") >= matches))
    prefix = F.slice("tokens", 1, F.size("tokens") - (matches - 1))
    return (own.select("id", F.explode(prefix).alias("posting")).join(signed.select("id", "signature"), "id")
            .select("posting.token", "posting.n", "id", "signature"))


def linked_in_groups(rows: DataFrame, group: str, value: str, compare: Callable) -> DataFrame:
    """(a, b): links between the ids of each ``group`` that join what ``compare`` finds linked.

    ``rows`` has the group, its size ``n``, an id and the value to compare.
    ``compare(values)`` yields for each row an array that is true for the earlier rows linked to it.
    """
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values in runs(batches):
            group_of = np.arange(len(ids))
            links: list[tuple[int, int]] = []
            for i, close in enumerate(compare(values)):
                for g in np.unique(group_of[:i][close]):
                    if g != group_of[i]:
                        links.append((ids[i], ids[g]))
                        low, high = sorted((g, group_of[i]))
                        group_of[group_of == high] = low
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*links)], ["a", "b"])

    return in_cells(rows, group, value).mapInArrow(linked, "a long, b long")


def _agreeing(matches: int) -> Callable:
    def compare(signatures: list[list[int]]) -> Iterator[np.ndarray]:
        rows = np.array(signatures, np.int32)
        for i, row in enumerate(rows):
            yield (rows[:i] == row).sum(1) >= matches
    return compare


def _similar(percent: int) -> Callable:
    def compare(sets: list[bytes]) -> Iterator[np.ndarray]:
        own = [np.frombuffer(s, np.uint64) for s in sets]
        sizes = np.array([len(s) for s in own])
        values, index = np.unique(np.concatenate(own), return_inverse=True)
        rows = np.repeat(np.arange(len(own)), sizes)
        order = np.argsort(index, kind="stable")
        holders, first = rows[order], np.searchsorted(index[order], np.arange(len(values) + 1))
        ends = np.cumsum(sizes)
        for i, (end, size) in enumerate(zip(ends, sizes)):
            mine = index[end - size:end]
            start, count = first[mine], first[mine + 1] - first[mine]
            places = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
            common = np.bincount(holders[places], minlength=len(own))[:i]
            yield 100 * common >= percent * (sizes[:i] + size - common)
    return compare


def link_similar(docs: DataFrame, id_col: str = "doc_id", percent: int = 80, shingle: int = SHINGLE) -> DataFrame:
    """(id, n_shingles, component_id): near-duplicate groups of all texts.

    Texts are linked when their sets of distinct lower-case shingles overlap by at least
    ``percent`` of their union; a text with fewer words than a shingle is one shingle.
    ``component_id`` is the smallest id that links lead to.  Null, empty and blank texts have no
    shingles and are linked with nothing.  Rows that share an id count as one text.  An empty table gives an
    empty result.  Columns other than the id and ``text`` are not read.
    """
    matches = least_matches(percent)
    signed = stored(signatures(docs, id_col, shingle), "signatures")
    some = signed.where("n_shingles > 0")
    classes = stored(some.groupBy("set_a", "set_b").agg(F.min("id").alias("first_id")), "equal-sets")
    distinct = stored(some.join(classes.select(F.col("first_id").alias("id")), "id", "left_semi")
                      .select("id", "signature").dropDuplicates(["id"]), "distinct-signatures")

    candidates = components(linked_in_groups(postings(distinct, matches), "token", "signature", _agreeing(matches)))
    heads = candidates.select(F.col("component").alias("node"), "component").distinct()
    clusters = stored(candidates.unionByName(heads), "candidate-clusters")
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("n"))

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_batches(batches):
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([s.tobytes() for s in shingle_sets(texts, shingle)], pa.binary())], ["node", "shingles"])

    texts = docs.select(F.col(id_col).cast("long").alias("node"), F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"))
    chosen = probably_in(texts, F.xxhash64("node"), key_bitmap(clusters, F.xxhash64("node")))
    sets = (chosen.mapInArrow(with_sets, "node long, shingles binary").join(clusters, "node").join(sizes, "component")
            .select("component", "n", F.col("node").alias("id"), "shingles"))
    links = linked_in_groups(sets, "component", "shingles", _similar(percent))
    groups = stored(components(links), "near-duplicates")

    return (signed.drop("signature").join(classes, ["set_a", "set_b"], "left")
            .join(groups, F.col("first_id") == F.col("node"), "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.coalesce("component", "first_id")).otherwise(F.col("id")).alias("component_id")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document at a similarity of 0.85; the smallest id stays."""
    found = link_similar(read_table(spark, folder, "documents"), percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))

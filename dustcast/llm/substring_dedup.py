"""Substring dedup with suffix automata over reference shards.

A word goes when a run of 50 words around it also occurs in a document with a smaller id.  To
keep shards small, passages first find each other by anchors: in every run of 50 words, the
25 words with the least hash are an anchor, so two documents that share a run share an anchor,
and the words around it hold the whole run.

* Passages that are equal around an anchor, the bulk of all copies, are settled by grouping.
* Passages that share an anchor but differ around it form a reference shard.  They are streamed
  in order of their documents through a suffix automaton of those before them; its matching
  lengths give the maximal spans that occur there.  Stretches that no other passage can share are
  left out first.

A shard goes to the one task that needs it; a broadcast would grow with the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dustcast.llm.cells import in_cells, runs
from dustcast.operators.membership import join_few, key_bitmap, probably_in
from dustcast.llm.shingles import mix, powers, shingle_hashes, text_batches, word_hashes
from dustcast.llm.suffix_automaton import SuffixAutomaton
from dustcast.llm.text import read_table
from dustcast.session import stored

RUN = 50
# Passages that one half of a shard holds at most.
SHARD = 20_000
_BASE = 0xD6E8FEB86659FD93


def _sliding(values: np.ndarray, width: int, take: np.ufunc) -> np.ndarray:
    """``take`` (minimum or maximum) over every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = take(values[:-step], values[step:])
        done += step
    return values


def _anchors(words: np.ndarray, run: int) -> np.ndarray:
    """Starts of the half-runs that have the least hash of some run; ``words`` has one run at least."""
    half = run // 2
    width = run - half + 1
    hashes = shingle_hashes(words, half)
    least = _sliding(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    return np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), width, np.maximum) == hashes)


def anchor_table(docs: DataFrame, run: int) -> DataFrame:
    """(id, anchor, at, start, length, around): each anchor with the place of the words around it,
    which hold every run that has the anchor, and their hash."""
    half = run // 2

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_batches(batches):
            words, bounds = word_hashes(texts)
            rows = []
            for doc_id, first, end in zip(ids, bounds[:-1], bounds[1:]):
                if end - first < run:
                    continue
                own = words[first:end]
                at = _anchors(own, run)
                start, stop = np.maximum(at - (run - half), 0), np.minimum(at + run, len(own))
                sums = np.concatenate([[np.uint64(0)], np.cumsum(own * powers(_BASE, len(own))[:len(own)])])
                around = mix((sums[stop] - sums[start]) * powers(pow(_BASE, -1, 2**64), len(own))[start]
                             + (stop - start).astype(np.uint64))
                rows.append((np.full(len(at), doc_id), shingle_hashes(own, half)[at].view(np.int64), start.astype(np.int32),
                             (stop - start).astype(np.int32), around.view(np.int64)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*rows)],
                                                 ["id", "anchor", "start", "length", "around"])

    return docs.mapInArrow(anchored, "id long, anchor long, start int, length int, around long")


def _passages(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(anchor, n, id, passage): the words that ``wanted`` (id, anchor, n, start, length) names."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_id, text, places = (column[row].as_py() for column in batch.columns)
                words = text.split()
                passages = [{"start": p["start"], "words": b" ".join(words[p["start"]:p["start"] + p["length"]])} for p in places]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p["anchor"] for p in places], pa.int64()), pa.array([p["n"] for p in places], pa.int64()),
                     pa.array([doc_id] * len(places), pa.int64()),
                     pa.array(passages, pa.struct([("start", pa.int32()), ("words", pa.binary())]))],
                    ["anchor", "n", "id", "passage"])

    places = wanted.groupBy("id").agg(F.collect_list(F.struct("anchor", "n", "start", "length")).alias("places"))
    texts = probably_in(docs, F.xxhash64("id"), key_bitmap(wanted, F.xxhash64("id"))).dropDuplicates(["id"])
    return (texts.join(places, "id").select("id", "text", "places")
            .mapInArrow(cut, "anchor long, n long, id long, passage struct<start: int, words: binary>"))


def _shared_stretches(passages: list[list[bytes]], run: int) -> list[list[tuple[int, int]]]:
    """Per passage, the (start, end) of stretches of at least ``run`` words whose word pairs all
    occur in other passages too; no run in common lies outside of them."""
    pairs = [list(zip(words, words[1:])) for words in passages]
    often = Counter(pair for own in pairs for pair in set(own))
    stretches = []
    for words, own in zip(passages, pairs):
        breaks = [-1, *(i for i, pair in enumerate(own) if often[pair] == 1), len(own)]
        stretches.append([(a + 1, b + 1) for a, b in zip(breaks, breaks[1:]) if b - a >= run])
    return stretches


def _matches(run: int):
    """For each shard, the spans of its passages that occur in documents with smaller ids."""

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, passages in runs(batches):
            texts = [p["words"].split(b" ") for p in passages]
            stretches = _shared_stretches(texts, run)
            rows = [(i, p["start"] + a, words[a:b]) for i, p, words, own in zip(ids, passages, texts, stretches) for a, b in own]
            reference, found = SuffixAutomaton(), []
            for doc_id, own in groupby(rows, key=lambda row: row[0]):
                new = []
                for _, start, words in own:
                    end = -1  # of the span that is open
                    length = 0
                    for i, length in enumerate(reference.matching_lengths(words), 1):
                        if length < run:
                            continue
                        if i - length > end:
                            found.append([doc_id, start + i - length, length])
                        else:
                            found[-1][2] += i - end
                        end = i
                    if length < len(words):
                        new.append(words)
                for words in new:
                    reference.add(words)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int32(), pa.int32()))],
                                                 ["id", "start", "length"])
    return matched


def repeated_spans(docs: DataFrame, run: int = RUN) -> DataFrame:
    """(id, spans): per document, (start, length) in words of what occurs in smaller ids.

    ``docs`` has id and text (UTF-8 bytes).  Spans may overlap.
    """
    anchors = stored(anchor_table(docs, run), "anchors")
    shared = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    candidates = stored(probably_in(anchors, F.col("anchor"), key_bitmap(shared, F.col("anchor"))), "shared-anchors")

    same = ["anchor", "around", "length"]
    passages = stored(candidates.groupBy(*same).agg(F.min("id").alias("first_id")), "passages")
    shards = passages.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = candidates.join(passages, same).where("first_id < id").select("id", "start", "length")
    differing = stored(candidates.join(passages.join(shards, "anchor"), same).where("first_id = id")
                       .select("id", "anchor", "n", "start", "length"), "differing-passages")
    partly = in_cells(_passages(docs, differing), "anchor", "passage", SHARD).mapInArrow(_matches(run), "id long, start int, length int")
    return copies.unionByName(partly).distinct().groupBy("id").agg(F.collect_list(F.struct("start", "length")).alias("spans"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", run: int = RUN) -> DataFrame:
    """(id, n_words, n_removed, text): every document without the runs of at least ``run`` words
    that occur in a document with a smaller id, its other words joined by one space.

    Words are runs of anything but ASCII white space, compared as they are.  Null text counts as
    empty.  Passages that only repeat within a document stay, and so do those of repeated rows,
    which share an id.  An empty table gives an empty result.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(row, 256) for row in range(0, batch.num_rows, 256)):
                counts, removed, left = [], [], []
                for text, spans in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                    words = text.split()
                    counts.append(len(words))
                    if spans:
                        stay = np.ones(len(words), bool)
                        for span in spans:
                            stay[span["start"]:span["start"] + span["length"]] = False
                        words = [words[i] for i in np.flatnonzero(stay)]
                    removed.append(counts[-1] - len(words))
                    left.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                                  pa.array(left, pa.binary()).cast(pa.string())], [id_col, "n_words", "n_removed", "text"])

    spans = stored(repeated_spans(texts, run), "repeated-spans")
    return (join_few(texts, spans, "id").select("id", "text", "spans")
            .mapInArrow(kept, f"`{id_col}` long, n_words long, n_removed long, text string"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    left = remove_repeated_passages(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

"""Alignment of two tokenizers' tokens over a corpus: which tokens share bytes, and how many documents hold each such pair.

Both tokenizers cut the same bytes.  Where tokens of both end, a group ends; tokens with a byte in common are linked.
How many documents hold a pair of linked ids takes an external count, as there may be billions of records:

1. Documents are read in blocks.  A block writes its pairs, each with its number of documents, as sorted
   compressed runs, one for each partition of the first tokenizer's ids.
2. A task merges the runs of a partition.  A heap says which run to read on, so that only a piece of each run is
   open.  Pairs come in order of the first id, so its highest count is known as soon as its last pair is
   counted; then every run gets the counts of its own pairs back.
3. Each block adds up the counts over its documents' links.

Blocks are bounded in size, and a partition's runs grow with its distinct pairs, not with their occurrences, so
a token in every document is no burden.  A text whose tokens don't stand for exactly its bytes has none, like an
empty or null text.  Each row of the input gives one row, also for repeated or null ids; other columns are left out.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dustcast.llm.byte_pairs import WORDS, gather
from dustcast.llm.text import read_table
from dustcast.session import stored

BLOCK_CHARS = 5_000_000
# Pairs in a compressed piece of a run.
PIECE = 1 << 14
# Tokens never cross a space after something else than white space.  Most texts have no other spaces.
PLAIN, CUT = re.compile(r"^ |\s (?:\s|$)|  "), re.compile(r"(?<=\S) ")
FIGURES = ["n_a", "n_b", "n_groups", "n_links"]


class Tokenizers:
    """A byte-level BPE tokenizer (JSON file) and a BPE model with byte fallback (SentencePiece file)."""

    def __init__(self, bytes_file: str, pieces_file: str):
        with open(bytes_file, encoding="utf-8") as file:
            model = json.load(file)["model"]
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{bytes_file}: ids are not in the order of the merges")
        # bytes that are no visible characters are written as those from 256 on
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in model["vocab"].items() if i <= merged[-1]}
        self.a = tiktoken.Encoding("bytes", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces_file)
        self.space = [self.b.piece_to_id("▁")]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.b_length = np.array([len(p) for p in self.b_bytes])
        self.a_length = np.zeros(merged[-1] + 1, np.int64)
        self.a_length[list(ranks.values())] = [len(token) for token in ranks]
        if max(len(self.a_length), len(pieces)) > 1 << 16:
            raise ValueError("a pair of ids has to fit in 32 bits")


@cache
def _tokenizers(bytes_file: str, pieces_file: str) -> Tokenizers:
    return Tokenizers(bytes_file, pieces_file)


def _ends(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of each list of ``values`` between ``ends``."""
    return np.diff(_ends(values)[ends])


class _Parts:
    """Tokens, groups and links of distinct parts of texts, each with a space before it."""

    def __init__(self, parts: list[str], t: Tokenizers):
        a = [t.a.encode_ordinary(" " + part) for part in parts]
        b = [ids or t.space for ids in t.b.encode(parts, num_threads=1)]  # a last space leaves an empty part
        join = lambda ids: b"".join(map(t.b_bytes.__getitem__, ids))
        self.wrong = np.array([join(ids) != b" " + part.encode() for part, ids in zip(parts, b)], bool)
        for i in np.flatnonzero(self.wrong):
            a[i], b[i] = [], []
        a_ends, b_ends = _ends([*map(len, a)]), _ends([*map(len, b)])
        a, b = (np.fromiter((i for ids in lists for i in ids), np.int64) for lists in (a, b))
        a_at, b_at = np.cumsum(t.a_length[a]), np.cumsum(t.b_length[b])  # where tokens end
        part_at = _ends(t.a_length[a])[a_ends]
        both, any_end = np.intersect1d(a_at, b_at, True), np.union1d(a_at, b_at)
        # between neighbouring ends lies one token of each side, and every linked pair shares one such stretch
        self.pairs = (a[np.searchsorted(a_at, any_end)] << 16 | b[np.searchsorted(b_at, any_end)]).astype(np.uint32)
        self.link_ends = np.searchsorted(any_end, part_at, "right")
        groups = np.searchsorted(both, part_at, "right")
        self.figures = np.stack([*map(np.diff, (a_ends, b_ends, groups, self.link_ends))])
        self.written = self._written(a, b, np.searchsorted(both, a_at), np.searchsorted(both, b_at), groups)

    @staticmethod
    def _written(a, b, a_group, b_group, groups) -> list[str]:
        """Each part's groups as text, as in ``3,7|5;2|9,4;``."""
        ids, side = np.concatenate([a, b]), np.repeat([0, 1], [len(a), len(b)])
        place = 2 * np.concatenate([a_group, b_group]) + side
        order = np.argsort(place, kind="stable")
        ids, place = ids[order], place[order]
        last = np.append(place[1:] != place[:-1], [True] * (len(place) > 0))
        signs = np.where(last, np.where(place % 2, ";", "|"), ",").tolist()
        text = "".join([f"{i}{sign}" for i, sign in zip(ids.tolist(), signs)])
        digits = 1 + sum((ids >= 10**k).astype(np.int64) for k in range(1, 5))
        at = _ends(digits + 1)[np.searchsorted(place, 2 * groups)]
        return [text[i:j] for i, j in zip(at[:-1].tolist(), at[1:].tolist())]


def _align(files: tuple[str, str], partitions: int):
    """For each block of texts: a row with their figures and links, and one for each partition with a run."""
    compress = lambda values: zstandard.ZstdCompressor(1).compress(values.tobytes())

    def rows(ids: list[pa.Array], taken: list[np.ndarray], parts: list[str], kind: pa.DataType) -> pa.RecordBatch:
        p = _Parts(parts, _tokenizers(*files))
        wrong = np.array([p.wrong[t].any() for t in taken])
        written = p.written
        digests = [hashlib.sha256("".join([written[i] for i in t.tolist()])[:-1].encode()).hexdigest() if len(t) and not w else ""
                   for t, w in zip(taken, wrong)]
        taken = [t[:0] if w else t for t, w in zip(taken, wrong)]
        text_ends, of_texts = _ends([*map(len, taken)]), np.concatenate(taken)
        # runs follow each other by partition; links keep the place of their pair among them
        pairs, links = np.unique(((p.pairs >> 16) % partitions).astype(np.uint64) << 32 | p.pairs, return_inverse=True)
        held = np.unique(np.repeat(np.arange(len(taken)), np.diff(text_ends)) * len(parts) + of_texts)
        link, n_links = gather(links, p.link_ends, held % max(len(parts), 1))
        held = np.unique(np.repeat(held // max(len(parts), 1), n_links) * len(pairs) + link)
        documents = np.bincount(held % max(len(pairs), 1), minlength=len(pairs)).astype(np.uint32)
        bounds = np.searchsorted(pairs, np.arange(partitions + 1, dtype=np.uint64) << 32)
        runs = [[compress(np.stack([np.diff(pairs[i:i + PIECE].astype(np.uint32), prepend=np.uint32(0)), documents[i:i + PIECE]])[:, :end - i])
                 for i in range(start, end, PIECE)] for start, end in zip(bounds[:-1], bounds[1:])]
        figures = [_sums(row[of_texts], text_ends) for row in p.figures]
        packed = [compress(x.astype(np.int32)) for x in (links, p.link_ends, of_texts, text_ends)]
        n, block = partitions + 1, uuid.uuid4().hex
        own = lambda value, kind: pa.array([value] + [None] * partitions, kind)
        all_ids = pa.ListArray.from_arrays(pa.array([0] + [len(taken)] * n, pa.int32()), pa.concat_arrays(ids))
        return pa.RecordBatch.from_arrays(
            [pa.array([block] * n), pa.array(range(-1, partitions), pa.int32()), pa.array([None, *runs], pa.list_(pa.binary())),
             all_ids, own(digests, pa.list_(pa.string())), *(own(x, pa.list_(pa.int64())) for x in figures), own(packed, pa.list_(pa.binary()))],
            ["block", "partition", "run", "ids", "digests", *FIGURES, "packed"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, taken, size, kind = [], [], 0, None
        parts: dict[str, int] = defaultdict(lambda: len(parts))
        for batch in batches:
            kind = batch.schema.field(0).type
            for i, text in enumerate(batch.column(1).to_pylist()):
                cut = (CUT.split(text) if PLAIN.search(text) else text.split(" ")) if text else []
                ids.append(batch.column(0).slice(i, 1))
                taken.append(np.fromiter(map(parts.__getitem__, cut), np.int64, len(cut)))
                size += len(text)
                if size >= BLOCK_CHARS:
                    yield rows(ids, taken, list(parts), kind)
                    ids, taken, size = [], [], 0
                    parts.clear()
        if ids:
            yield rows(ids, taken, list(parts), kind)

    return blocks


class _Run:
    """A run that is read piece by piece; ``pairs`` and ``documents`` are what is open of it."""

    def __init__(self, pieces: list[bytes]):
        self.pieces, self.answers = iter(pieces), []
        self.pairs = self.documents = np.zeros(0, np.uint32)

    def read_on(self) -> bool:
        piece = next(self.pieces, None)
        if piece is None:
            return False
        steps, documents = np.frombuffer(zstandard.ZstdDecompressor().decompress(piece), np.uint32).reshape(2, -1)
        self.pairs = np.concatenate([self.pairs, np.cumsum(steps, dtype=np.uint32)])
        self.documents = np.concatenate([self.documents, documents])
        return True


def merge_runs(runs: list[list[bytes]]) -> list[np.ndarray]:
    """For each run, its pairs' numbers of documents over all runs, negative unless the highest of their first id."""
    runs = [_Run(pieces) for pieces in runs]
    queue = [(int(run.pairs[-1]), i) for i, run in enumerate(runs) if run.read_on()]
    heapq.heapify(queue)
    first = np.array([run.pairs[0] if len(run.pairs) else 1 << 32 for run in runs], np.int64)
    while queue:
        # no run has unread pairs before the end of the one that is read least far
        end, i = queue[0]
        if runs[i].read_on():
            heapq.heapreplace(queue, (int(runs[i].pairs[-1]), i))
        else:
            heapq.heappop(queue)
        complete = (queue[0][0] >> 16) << 16 if queue else 1 << 32
        ready = np.flatnonzero(first < complete)
        if not len(ready):
            continue
        cuts = [int(np.searchsorted(runs[r].pairs, complete)) for r in ready]
        pairs, place = np.unique(np.concatenate([runs[r].pairs[:c] for r, c in zip(ready, cuts)]), return_inverse=True)
        total = np.bincount(place, np.concatenate([runs[r].documents[:c] for r, c in zip(ready, cuts)])).astype(np.int64)
        starts = np.flatnonzero(np.diff(pairs >> 16, prepend=-1))
        highest = np.repeat(np.maximum.reduceat(total, starts), np.diff(np.append(starts, len(pairs))))
        answers = np.split(np.where(total == highest, total, -total)[place], np.cumsum(cuts)[:-1])
        for r, c, answer in zip(ready, cuts, answers):
            runs[r].answers.append(answer)
            runs[r].pairs, runs[r].documents = runs[r].pairs[c:], runs[r].documents[c:]
            first[r] = runs[r].pairs[0] if len(runs[r].pairs) else 1 << 32
    return [np.concatenate([np.zeros(0, np.int64), *run.answers]) for run in runs]


def _merge(table: pa.Table) -> pa.Table:
    compress = zstandard.ZstdCompressor(1).compress
    answers = [compress(a.tobytes()) for a in merge_runs(table["run"].to_pylist())]
    return pa.table([table["block"], table["partition"], pa.array(answers, pa.binary())], ["of", "partition", "answer"])


def _texts(answers: pa.Table, block: pa.Table) -> pa.Table:
    """The figures of a block's texts, with those that depend on counts."""
    unpack = zstandard.ZstdDecompressor().decompress
    counts = np.frombuffer(b"".join(map(unpack, answers.sort_by("partition")["answer"].to_pylist())), np.int64)
    links, link_ends, of_texts, text_ends = (np.frombuffer(unpack(x), np.int32) for x in block["packed"][0].as_py())
    over_texts = lambda values: pa.array(_sums(_sums(values[links], link_ends)[of_texts], text_ends))
    kept = [block[c].combine_chunks().flatten() for c in ("ids", *FIGURES)]
    return pa.table([*kept, over_texts((counts > 0).astype(np.int64)), over_texts(np.abs(counts)),
                     block["digests"].combine_chunks().flatten()], ["id", *FIGURES, "n_best", "count_sum", "groups_sha256"])


def align(docs: DataFrame, bytes_file: str, pieces_file: str, id_col: str = "doc_id") -> DataFrame:
    """For each row of ``docs``: its numbers of tokens, groups and links, the links whose pair is the most
    frequent of its first id, the sum of the links' counts, and a digest of the groups."""
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    figures = ", ".join(f"{c} array<bigint>" for c in FIGURES)
    blocks = stored(texts.mapInArrow(_align((bytes_file, pieces_file), partitions), f"block string, partition int, run array<binary>, "
                                     f"ids array<{kind}>, digests array<string>, {figures}, packed array<binary>"), "aligned-blocks")
    runs = blocks.where("partition >= 0").select("block", "partition", "run")
    answers = stored(runs.groupBy("partition").applyInArrow(_merge, "of string, partition int, answer binary"), "pair-counts")
    own = blocks.where("partition < 0").drop("partition", "run")
    columns = ", ".join(f"{c} bigint" for c in [*FIGURES, "n_best", "count_sum"])
    return (answers.groupBy("of").cogroup(own.groupBy("block")).applyInArrow(_texts, f"id {kind}, {columns}, groups_sha256 string")
            .withColumnRenamed("id", id_col))


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents, cut by a byte-level and a piece tokenizer."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return align(read_table(spark, folder, "documents"), os.path.join(tokenizers, "byte_bpe_50k.json"),
                 os.path.join(tokenizers, "piece_bpe_32k.model"))

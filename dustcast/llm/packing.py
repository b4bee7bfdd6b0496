"""Best-fit packing of documents into sequences of several permitted lengths.

Documents, longest first, go into the open sequence that they fill best.  When none has room, a
new one is opened in the length that costs least for what is still to be packed: long sequences
cost more attention, short ones more overhead.  In the end each sequence shrinks to the shortest
permitted length that holds its contents.

Each task packs the documents it reads, in blocks of bounded size, so nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dustcast.llm.text import read_table

# Permitted sequence lengths in words.
LENGTHS = (512, 1024, 2048, 4096)
# Cost of a sequence of n words: n + n * n / ATTENTION + OVERHEAD.
ATTENTION, OVERHEAD = 8192, 64
# Text that a task packs at once.
BLOCK_BYTES = 32_000_000
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SCHEMA = "sequence long, capacity int, position int, doc_id long, piece int, n_words int, text string"


def cost(length: int) -> float:
    return length + length * length / ATTENTION + OVERHEAD


def best_fit(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS) -> tuple[list[tuple[int, int]], list[int]]:
    """(sequence, position) of each size, and the length of each sequence.

    Sizes are positive and at most the greatest length.  Ties go by the order of ``sizes``.
    """
    lengths = sorted(lengths)
    with_room: list[list[int]] = [[] for _ in range(lengths[-1] + 1)]  # open sequences by free words
    rooms = 0  # bit n: some open sequence has n free words
    filled: list[int] = []
    places: list[tuple[int, int]] = [(0, 0)] * len(sizes)
    left = sum(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[item]
        enough = rooms >> size
        if enough:
            room = size + (enough & -enough).bit_length() - 1
            sequence = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room = min((n for n in lengths if n >= size), key=lambda n: cost(n) / min(n, left))
            sequence = len(filled)
            filled.append(0)
        places[item] = (sequence, filled[sequence])
        filled[sequence] += size
        left -= size
        if room > size:
            with_room[room - size].append(sequence)
            rooms |= 1 << (room - size)
    return places, [next(n for n in lengths if n >= words) for words in filled]


def _pieces(text: bytes, longest: int) -> Iterator[tuple[int, bytes]]:
    """(words, text) of the parts of ``text`` with at most ``longest`` words; joined, they give it."""
    n = len(text.split())
    if 0 < n <= longest:
        yield n, text
    elif n:
        starts = [m.start() for m in WORD.finditer(text)][::longest]
        for k, (start, end) in enumerate(zip([0, *starts[1:]], [*starts[1:], len(text)])):
            yield min(longest, n - k * longest), text[start:end]


def _pack(batches: Iterator[pa.RecordBatch], lengths: Sequence[int], block_bytes: int) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get()
    next_sequence = (task.partitionId() if task else 0) << 40
    block: list[tuple[int, int, int, bytes]] = []
    held = 0

    def packed() -> pa.RecordBatch:
        nonlocal next_sequence
        places, capacities = best_fit([words for _, _, words, _ in block], lengths)
        columns = [(next_sequence + s, capacities[s], at, *piece) for (s, at), piece in zip(places, block)]
        next_sequence += len(capacities)
        types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.string()]
        names = ["sequence", "capacity", "position", "doc_id", "piece", "n_words", "text"]
        arrays = [pa.array(c, pa.binary()).cast(t) if t == pa.string() else pa.array(c, t)
                  for c, t in zip(zip(*columns), types)]
        return pa.RecordBatch.from_arrays(arrays, names)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for k, (words, part) in enumerate(_pieces(text, max(lengths))):
                block.append((doc_id, k, words, part))
                held += len(part)
            if held >= block_bytes:
                yield packed()
                block, held = [], 0
    if block:
        yield packed()


def pack(docs: DataFrame, id_col: str = "doc_id", lengths: Sequence[int] = LENGTHS,
         block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each part of a document, with its sequence and its place there.

    ``position`` counts the words before it in the sequence, whose length is ``capacity``.
    Documents longer than every permitted length are cut between words; the parts of a document,
    joined in order, give its text.  Documents with null text or no words have nothing to pack and
    no row.  Repeated rows are packed separately.  An empty table gives an empty result.  Columns
    other than the id and ``text`` are not read.
    """
    texts = docs.select(F.col(id_col).cast("long"), F.encode(F.coalesce("text", F.lit("")), "UTF-8"))
    return texts.mapInArrow(lambda batches: _pack(batches, lengths, block_bytes), SCHEMA)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    return pack(read_table(spark, folder, "documents"))

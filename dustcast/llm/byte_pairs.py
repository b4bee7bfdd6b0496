"""Byte-pair encoding of texts, and decoding.

Documents are read in blocks.  A block lists its distinct words once and keeps each text as a row of
places in that list, so that only word lists travel between tasks, never texts.  Each distinct word of the
corpus is then encoded once, in built-in functions: a fold over its bytes joins, again and again, the two
neighbouring tokens whose union has the lowest rank, until no two neighbours make a token.  The ranks
are a literal of that expression.  At the end every block gets the tokens of its words back and puts its
texts together; decoding joins the bytes that the tokens stand for.

Null and empty texts have no tokens.  Each row of the input gives one row, so repeated rows and ids are kept
apart, and an empty table gives an empty one.  Other columns are left out.  A very long text makes a
block of its own; a word's time grows with the square of its length.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dustcast.llm.text import read_table
from dustcast.session import stored

# Words of a text: contractions, letters, digits and other signs with a space before them, and white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A word always starts at a space before something else than white space, and at any other unless that is
# in the midst of white space, which few texts have.
CUT, AMIDST = regex.compile(r" (?=\S)"), re.compile(r"\s (?:\s|$)")
BLOCK_CHARS = 4_000_000
# A word's place in a block is one number: the block's, which is made of its task's and a count, and the place in so many bits.
COUNT_BITS, PLACE_BITS = 15, 28
# Places of words that a task gathers by block before it passes them on.
PLACES_TOGETHER = 4_000_000
# In an expression a token is the character whose code point is the token's number, so these have to be characters.
MOST_TOKENS = 0xD800
NONE, DETOUR = "\uffff", 0xE000
# The ranks are dealt out to so many short maps, as a map is searched from its start.
MAPS = 1 << 15


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file, which has a token in base 64 and its rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def fold_word(word: Column, ranks: dict[bytes, int]) -> Column:
    """The tokens of a word, each as a character."""
    if max(ranks.values()) >= MOST_TOKENS or any(bytes([b]) not in ranks for b in range(256)):
        raise ValueError(f"the ranks have to cover all single bytes and stay below {MOST_TOKENS}")
    maps: list[dict[str, str]] = [{} for _ in range(MAPS)]
    for token, rank in ranks.items():
        for i in range(1, len(token)):
            if token[:i] in ranks and token[i:] in ranks:
                pair = chr(ranks[token[:i]]) + chr(ranks[token[i:]])
                maps[crc32(pair.encode()) % MAPS][pair] = chr(rank)
    literal = F.from_json(F.lit(json.dumps(maps, ensure_ascii=False, separators=(",", ":"))), "array<map<string,string>>")
    # bytes as characters; the one for number 0 takes a detour, as translate() drops it
    numbers = [chr(ranks[bytes([b])] or DETOUR) for b in range(256)]
    bytes_of_word = F.translate(F.decode(F.encode(word, "UTF-8"), "ISO-8859-1"), "".join(map(chr, range(256))), "".join(numbers))
    single = F.replace(bytes_of_word, F.lit(chr(DETOUR)), F.lit("\0"))

    def fold(table: Column, tokens: Column) -> Column:
        union = lambda pair: F.coalesce(table[(F.crc32(pair) % MAPS).cast("int")][pair], F.lit(NONE))

        def join(state: Column, _: Column) -> Column:
            tokens, unions = state["tokens"], state["unions"]

            def at(state: Column, lowest: Column) -> Column:
                place = F.position(lowest, unions)
                around = F.concat(union(F.concat(F.substring(tokens, place - 1, F.lit(1)), lowest)),
                                  union(F.concat(lowest, F.substring(tokens, place + 2, F.lit(1)))))
                return F.struct(F.overlay(tokens, lowest, place, F.lit(2)).alias("tokens"),
                                F.overlay(unions, around, place - 1, F.lit(3)).alias("unions"))

            # a fold over one value is a way to compute it once
            return F.aggregate(F.array(F.array_min(F.split(unions, ""))), state,
                               lambda state, lowest: F.when(lowest == NONE, state).otherwise(at(state, lowest)))

        unions = F.transform(F.split(tokens, ""), lambda t, i: union(F.concat(t, F.substring(tokens, i + 2, F.lit(1)))))
        # both strings start with a sign for no token, so that each token has one before it
        start = F.struct(F.concat(F.lit(NONE), tokens).alias("tokens"), F.concat(F.lit(NONE), F.array_join(unions, "")).alias("unions"))
        return F.aggregate(F.sequence(F.lit(2), F.length(tokens)), start, join, lambda state: F.substring(state["tokens"], F.lit(2), F.length(state["tokens"])))

    folded = F.transform(F.array(literal), lambda table: F.transform(F.array(single), lambda tokens: fold(table, tokens))[0])[0]
    return F.when(F.octet_length(word) < 2, single).otherwise(folded)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers in few bytes: their lowest bytes first, then the next, as the higher ones are mostly alike."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unpack(packed: list[bytes], kind: str) -> np.ndarray:
    """The numbers of several packed lists in a row."""
    size = np.dtype(kind).itemsize
    lists = [np.frombuffer(zstandard.decompress(p), np.uint8).reshape(size, -1).T.tobytes() for p in packed]
    return np.frombuffer(b"".join(lists), kind)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each block of texts: their ids, the distinct words, and for each text its words' places among them."""

    numbers = count(TaskContext.get().partitionId() << COUNT_BITS)

    def block(ids: list[pa.Array], texts: list[str]) -> pa.RecordBatch:
        # what lies between cuts repeats, so it is looked up; the first part of a text has no space before it
        parts: dict[str | tuple[str], int] = defaultdict(lambda: len(parts))
        taken, n_parts = [], []
        for text in texts:
            first, *rest = CUT.split(text) if AMIDST.search(text) else text.split(" ")
            taken += [parts[(first,)], *map(parts.__getitem__, rest)]
            n_parts.append(1 + len(rest))
        words: dict[str, int] = defaultdict(lambda: len(words))
        places, ends = [], [0]
        for part in parts:
            places += map(words.__getitem__, WORDS.findall(part[0] if isinstance(part, tuple) else " " + part))
            ends.append(len(places))
        of_text, per_part = gather(np.array(places, np.int32), np.array(ends), np.array(taken, np.int64))
        counts = np.add.reduceat(per_part, np.cumsum([0, *n_parts[:-1]])).astype(np.int32)
        packed = [pack(of_text), pack(counts)]
        rows = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), pa.concat_arrays(ids))
        return pa.RecordBatch.from_arrays([pa.array([next(numbers)]), rows, pa.array([list(words)], pa.list_(pa.string())),
                                           *(pa.array([x], pa.binary()) for x in packed)], ["block", "ids", "words", "places", "counts"])

    ids, texts, size = [], [], 0
    for batch in batches:
        for i, text in enumerate(batch.column(1).to_pylist()):
            ids.append(batch.column(0).slice(i, 1))
            texts.append(text)
            size += len(text)
            if size >= BLOCK_CHARS:
                yield block(ids, texts)
                ids, texts, size = [], [], 0
    if texts:
        yield block(ids, texts)


def gather(values: np.ndarray, ends: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists ``which`` of ``values``, whose list i lies from ends[i] to ends[i + 1], in a row; and their lengths."""
    lengths = np.diff(ends)[which]
    after = np.cumsum(lengths)
    return values[np.repeat(ends[which] - after + lengths, lengths) + np.arange(after[-1] if len(after) else 0)], lengths


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tokens of words with their places, gathered by block, so that a block gets a few rows instead of one a word."""

    def gathered(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        tokens = np.frombuffer(b"".join(table["tokens"].to_pylist()), "<u2")
        ends = np.cumsum([0, *pc.binary_length(table["tokens"]).to_numpy() // 2])
        at = pc.list_flatten(table["places"]).to_numpy()
        order = np.argsort(at)
        at, word = at[order], np.repeat(np.arange(len(table)), pc.list_value_length(table["places"]).to_numpy())[order]
        of, first = np.unique(at >> PLACE_BITS, return_index=True)
        for block, start, end in zip(of.tolist(), first, [*first[1:], len(at)]):
            numbers, lengths = gather(tokens, ends, word[start:end])
            places = (at[start:end] & ((1 << PLACE_BITS) - 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array([block]), *(pa.array([pack(x)]) for x in (places, lengths.astype(np.int32), numbers))],
                                             ["of", "places", "lengths", "tokens"])

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(pc.list_flatten(batch["places"]))
        if size >= PLACES_TOGETHER:
            yield from gathered(held)
            held, size = [], 0
    if size:
        yield from gathered(held)


def _texts(words: pa.Table, blocks: pa.Table) -> pa.Table:
    """The tokens of each text of a block, from those of its distinct words."""
    of_word, lengths, tokens = (unpack(words[c].to_pylist(), kind) for c, kind in (("places", "<i4"), ("lengths", "<i4"), ("tokens", "<u2")))
    places, counts = (unpack(blocks[c].to_pylist(), "<i4") for c in ("places", "counts"))
    numbers, lengths = gather(tokens.astype("<u4"), np.cumsum([0, *lengths]), np.argsort(of_word)[places])
    bounds = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
    texts = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(bounds * 4), pa.py_buffer(numbers)])
    return pa.Table.from_arrays([blocks["ids"].combine_chunks().flatten(), texts.cast(pa.binary())], ["id", "ids"])


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id") -> DataFrame:
    """(id, ids) for each row of ``docs``: the numbers of its text's tokens, 4 bytes each, lowest byte first."""
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    blocks = stored(texts.mapInArrow(_blocks, f"block long, ids array<{kind}>, words array<string>, places binary, counts binary"),
                    "text-blocks")
    listed = blocks.select("block", F.posexplode("words").alias("place", "word"))
    places = F.collect_list(F.shiftleft("block", PLACE_BITS) + F.col("place")).alias("places")
    folded = listed.groupBy("word").agg(places).select("places", F.encode(fold_word(F.col("word"), ranks), "UTF-16LE").alias("tokens"))
    words = folded.mapInArrow(_by_block, "of long, places binary, lengths binary, tokens binary")
    texts = words.groupBy("of").cogroup(blocks.drop("words").groupBy("block")).applyInArrow(_texts, f"id {kind}, ids binary")
    return texts.withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with a column ``decoded``: the bytes that its ``ids`` stand for."""
    pieces = {number: token for token, number in ranks.items()}

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [b"".join(map(pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(joined, encoded.withColumn("decoded", F.lit(b"")).schema)


def document_tokens(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """Number and digest of each document's tokens, and a digest of what they decode to."""
    ranks = read_ranks(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    texts = decode(encode(read_table(spark, folder, "documents"), ranks), ranks)
    return texts.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

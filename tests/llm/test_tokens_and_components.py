"""Token and embedding jobs against the tokenizers' own libraries and brute force, on small rows with odd ones."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import tiktoken
import zstandard

from dustcast.llm import byte_pairs, token_alignment, whitening
from tests.llm.rows import documents, odd_texts

SIGNS = ["a", "the", "Straße", " ", " ", "  ", "\n", "\t", " ", " ", "\x1c", "'s", "!", "12", "é", "▁", "漢字", "́", "<s>", "🙂", "\0"]


def mixed_texts() -> dict:
    draw = random.Random(7)
    mixed = {1000 + i: "".join(draw.choices(SIGNS, k=draw.randint(1, 30))) for i in range(300)}
    return odd_texts() | mixed | {5000: "x" * 3000, 5001: " ", 5002: "  ", 5003: "a \n ", 5004: None, 5005: ""}


@pytest.fixture(scope="module")
def tokenizers() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_byte_pairs_are_those_of_the_library(spark, tokenizers):
    ranks = byte_pairs.read_ranks(f"{tokenizers}/byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_pairs.WORDS.pattern, mergeable_ranks=ranks, special_tokens={})
    texts = mixed_texts()
    docs = documents(spark, texts)
    got = byte_pairs.decode(byte_pairs.encode(docs.union(docs.where("doc_id = 1000")), ranks), ranks).collect()
    assert Counter(r.doc_id for r in got) == Counter([*texts, 1000])
    for row in got:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text), repr(text)
        assert row.decoded.decode() == text
    assert byte_pairs.encode(docs.limit(0), ranks).count() == 0


def test_places_of_words_take_few_bytes():
    places = (np.random.default_rng(3).zipf(1.3, 200_000) % 60_000).astype(np.int32)
    packed = byte_pairs.pack(places)
    assert (byte_pairs.unpack([packed, packed], "<i4") == np.tile(places, 2)).all()
    assert len(packed) < 0.9 * len(zstandard.compress(places.tobytes(), 1))
    assert len(byte_pairs.unpack([byte_pairs.pack(places[:0])], "<i4")) == 0 == len(byte_pairs.unpack([], "<i4"))


def aligned_by_hand(texts: dict, t: token_alignment.Tokenizers) -> dict:
    """Figures of each text from a walk over its tokens."""
    links, found = {}, {}
    for i, text in texts.items():
        a, b = (t.a.encode_ordinary(" " + text), t.b.encode(text)) if text else ([], [])
        if b"".join(t.b_bytes[x] for x in b) != (" " + text).encode() if text else True:
            links[i], found[i] = [], (0, 0, 0, "")
            continue
        a_ends = list(accumulate(len(t.a.decode_single_token_bytes(x)) for x in a))
        b_ends = list(accumulate(len(t.b_bytes[x]) for x in b))
        links[i], groups, group, p, q = [], [], ([], []), 0, 0
        while p < len(a):
            links[i].append((a[p], b[q]))
            a_done, b_done = a_ends[p] <= b_ends[q], b_ends[q] <= a_ends[p]
            group[0].extend([str(a[p])] * a_done)
            group[1].extend([str(b[q])] * b_done)
            if a_done and b_done:
                groups.append("|".join(map(",".join, group)))
                group = [], []
            p, q = p + a_done, q + b_done
        found[i] = (len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest())
    counts = Counter(pair for own in links.values() for pair in set(own))
    best: Counter = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return {i: (*found[i][:3], len(own), sum(counts[x] == best[x[0]] for x in own), sum(counts[x] for x in own), found[i][3])
            for i, own in links.items()}


def test_alignment_is_that_of_a_walk_over_the_tokens(spark, tokenizers, monkeypatch):
    files = f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model"
    texts = mixed_texts()
    docs = documents(spark, texts)
    got = {row.doc_id: tuple(row)[1:] for row in token_alignment.align(docs.repartition(5), *files).collect()}
    assert got == aligned_by_hand(texts, token_alignment.Tokenizers(*files))
    assert token_alignment.align(docs.limit(0), *files).count() == 0


def test_runs_merge_to_counts_over_all(monkeypatch):
    monkeypatch.setattr(token_alignment, "PIECE", 7)
    draw, compress = random.Random(3), token_alignment.zstandard.ZstdCompressor().compress
    # made-up runs: sorted pairs of a first id (upper half) and a second one with their numbers of documents
    runs = [sorted({draw.randint(0, 9) << 16 | draw.randint(0, 30) for _ in range(draw.choice([0, 5, 90]))}) for _ in range(12)]
    counts = [[draw.randint(1, 5) for _ in run] for run in runs]
    total, best = Counter(), Counter()
    for run, own in zip(runs, counts):
        for pair, n in zip(run, own):
            total[pair] += n
    for pair, n in total.items():
        best[pair >> 16] = max(best[pair >> 16], n)
    pieces = [[compress(np.array([np.diff(run[i:i + 7], prepend=0), own[i:i + 7]], np.uint32).tobytes()) for i in range(0, len(run), 7)]
              for run, own in zip(runs, counts)]
    expected = [[total[p] if total[p] == best[p >> 16] else -total[p] for p in run] for run in runs]
    assert [answer.tolist() for answer in token_alignment.merge_runs(pieces)] == expected


def test_whitening_matches_eigenvectors(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(300, 6)) @ np.diag([5, 3, 2, 1, 0.5, 0]) @ draw.normal(size=(6, 6))
    vectors[:, 5] = 0.25  # a dimension without variance
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(7, vectors[7].tolist(), "x"), (None, vectors[8].tolist(), "x")]
    table = spark.createDataFrame(rows + [(900 + i, v, "x") for i, v in enumerate(odd)], "vec_id long, embedding array<double>, id string")
    x = whitening.in_steps(table)
    fitted = whitening.fit(x, components=4)
    steps = np.floor(np.array([r[1] for r in rows]) * 64) + 1_000_000
    centred = steps - steps.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(steps))
    expected = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = whitening.whitened(x, fitted).collect()
    assert len(got) == 4 * len(rows) and whitening.identity_error(x, fitted) < 1e-9
    apart = len(steps) * steps - steps.sum(0)
    for row in got:
        if row.id is not None:
            assert abs(abs(row.whitened) - abs(expected[row.id, row.component - 1])) < 1e-8
            assert row.deviation == int((apart[row.id] ** 2).sum())
            assert abs(row.explained - values[-row.component] / values.sum()) < 1e-9
    assert len(whitening.fit(x, components=32).explained) == 5
    assert whitening.fit(x.where("id = 3")) is None and whitening.fit(x.limit(0)) is None

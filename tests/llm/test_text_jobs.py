"""Jobs on document tables against brute force, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dustcast.llm import exact_dedup, line_dedup, minhash, mixing, packing, secrets, substring_dedup
from dustcast.llm.cells import in_cells
from dustcast.llm.suffix_automaton import SuffixAutomaton
from tests.llm.rows import SCHEMA, documents, odd_texts, words

SPACE = re.compile(r"[\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, odd_texts()).repartition(3).cache()


def split(text):
    return [w for w in SPACE.split(text or "") if w]


def test_exact_duplicates_equal_grouping_by_text(spark, tmp_path, docs):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    groups = defaultdict(list)
    for i, text in odd_texts().items():
        groups[hashlib.sha256(SPACE.sub(" ", text or "").encode()).hexdigest()].append(i)
    got = {tuple(r) for r in exact_dedup.exact_duplicates(spark, str(tmp_path)).collect()}
    assert got == {(i, min(ids), len(ids), i == min(ids), key) for key, ids in groups.items() for i in ids}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_all_pairs(docs, percent):
    sets = {}
    for i, text in odd_texts().items():
        w = split((text or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.link_similar(docs, percent=percent).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_groups_in_blocks_find_the_same_links(docs, monkeypatch):
    whole = {r.doc_id: r.component_id for r in minhash.link_similar(docs).collect()}
    monkeypatch.setattr(minhash, "in_cells", lambda rows, group, value: in_cells(rows, group, value, 2))
    assert {r.doc_id: r.component_id for r in minhash.link_similar(docs).collect()} == whole


def test_repeated_passages_equal_a_scan_of_all_runs(docs):
    seen, want = set(), {}
    for i, text in sorted(odd_texts().items()):
        w = split(text)
        runs = [tuple(w[k:k + 50]) for k in range(len(w) - 49)]
        gone = {k + j for k, run in enumerate(runs) if run in seen for j in range(50)}
        seen.update(runs)
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in substring_dedup.remove_repeated_passages(docs).collect()}
    assert got == want


def test_suffix_automaton_gives_matching_lengths():
    passages = [b"a b a b c".split(), b"b a b b a".split(), b"c a b".split()]
    automaton = SuffixAutomaton()
    for passage in passages:
        automaton.add(passage)
    known = {tuple(p[a:b]) for p in passages for a in range(len(p)) for b in range(a + 1, len(p) + 1)}
    query = b"b a b c a b b a b x a b a b c".split()
    want = [max([0, *(n for n in range(1, i + 1) if tuple(query[i - n:i]) in known)]) for i in range(1, len(query) + 1)]
    assert list(automaton.matching_lengths(query)) == want


def test_repeated_lines_go_but_for_their_first_occurrence(docs):
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    texts = odd_texts()
    assert got[1].text is None and got[14].text == texts[14] and got[15].kept == "x"
    left = got[15].text.split("\n")
    assert left[0] == "start of another text" and left[-1] == "and its end" and len(left) < 20
    assert all(got[i].text == texts[i] for i in texts if i != 15)


def test_repeated_passages_of_lines_equal_a_scan_of_all_runs(spark):
    draw = random.Random(3)
    texts = {i: "\n".join(draw.choices(["", *"abcdefghijklm"], k=draw.randint(1, 12))) for i in range(60)}
    first, want = {}, {}
    for i, text in texts.items():
        lines = text.split("\n")
        full = [k for k, line in enumerate(lines) if line]
        gone = set()
        for a, b in zip(full, full[1:]):
            doc, at = first.setdefault(tuple(lines[a:b + 1]), (i, a))
            if doc != i or at + b - a < a:
                gone.update(range(a, b + 1))
        want[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(documents(spark, texts)).collect()}
    assert got == want and want != texts


def test_packing_keeps_every_word_and_fills_sequences(docs):
    rows = packing.pack(docs, lengths=(64, 256, 1024)).collect()
    parts, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        parts[r.doc_id][r.piece] = r.text
        sequences[r.sequence, r.capacity].append((r.position, r.n_words))
    assert {i: "".join(p[k] for k in sorted(p)) for i, p in parts.items()} == {i: t for i, t in odd_texts().items() if split(t)}
    for (_, capacity), places in sequences.items():
        at = 0
        for position, n in sorted(places):
            assert position == at
            at += n
        assert at <= capacity and (capacity == 64 or at > capacity / 4)


def test_mix_meets_its_targets(spark):
    docs = documents(spark, {i: "w " * (i % 40 + 1) for i in range(2000)})
    size = F.length("text") / 2
    rows = mixing.mix_sources(docs, size.cast("long"), F.lit(1.0)).collect()
    assert len(rows) == 2000 and max(r.copies for r in rows) <= 2
    taken, target, whole = defaultdict(int), {}, {}
    for r in rows:
        taken[r.target] += r.copies * r.size
        target[r.target], whole[r.target] = r.target, r.source_size
    assert all(abs(taken[t] - t) <= 20 and t <= 2 * whole[t] for t in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(whole.values()))
    assert {(r.doc_id, r.copies) for r in rows} == {(r.doc_id, r.copies) for r in mixing.mix_sources(docs, size.cast("long"), F.lit(1.0)).collect()}


def test_mix_keeps_documents_without_an_id(spark):
    docs = documents(spark, {i: " ".join(words(40, i)) for i in range(200)})
    rows = docs.withColumn("doc_id", F.when(F.col("doc_id") != 7, F.col("doc_id"))).withColumn("source", F.lit("one"))
    assert corpus_pipeline.mix(spark, rows, "").where("doc_id is null").count() > 0


def test_weak_credentials_need_their_other_parts(spark):
    # Made-up credentials.
    access, key, url = "AKIA" + "Q7" * 8, "wJalrX" + "a1B2" * 8 + "Zz", "https://store.example.org/a"
    texts = {1: f"𝄞 {access} and {key} at {url}", 2: f"{key} at {url}", 3: f"{access} {'far ' * 200}{key}",
             4: "token: short token = 'abcdefghijkl'", 5: None, 6: "deadbeef" * 3,
             7: f"AWS_ACCESS_KEY_ID={access}\nAWS_SECRET_ACCESS_KEY={key}\nURL={url}"}
    found = secrets.find_secrets(documents(spark, texts), F.col("text")).collect()
    spans = {r.doc_id: [(s.kind, (texts[r.doc_id] or "")[s.start:s.end]) for s in [*r.strong, *r.linked]] for r in found}
    assert spans == {1: [("access", access), ("key", key), ("endpoint", url)], 2: [], 3: [("access", access)],
                     4: [("assign", "token = 'abcdefghijkl")], 5: [], 6: [("hex", "deadbeef" * 3)],
                     7: [("access", access), ("key", key), ("endpoint", url)]}


def test_secret_places_equal_a_scan_of_each_text(spark):
    # made-up credentials: many in one text, next to odd characters, some too short to count
    draw = random.Random(5)
    pieces = ["token=abcdefghijkl", "password: 'short'", "API_KEY = \"ABCDEFGH12345678\"", "AKIA" + "B2" * 8, "AKIASHORT", "0123456789abcdef" * 2,
              "k" * 40, "https://example.org/a", "𝄞é", "word " * 50]
    texts = {i: " ".join(draw.choices(pieces, k=n)) for i, n in enumerate([0, 1, 7, 499, 500, 501, 1500])}
    rules = secrets.STRONG | secrets.WEAK

    def expected(text):
        found = {kind: [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
                 for kind, (pattern, group, least) in rules.items()}
        near = lambda part, kinds: any(abs(part[0] - other[0]) <= secrets.REACH for kind in kinds for other in found[kind])
        weak = [x for x in found["key"] if near(x, ["access"])]
        weak += [x for x in found["endpoint"] if near(x, ["access"]) and near(x, ["assign", "key"])]
        return sorted(x for kind in secrets.STRONG for x in found[kind]), sorted(weak)

    for r in secrets.find_secrets(documents(spark, texts), F.col("text")).collect():
        places = [sorted((s.start, s.kind, s.end) for s in found) for found in (r.strong, r.linked)]
        assert tuple(places) == expected(texts[r.doc_id])


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    results = [minhash.link_similar(none), substring_dedup.remove_repeated_passages(none), line_dedup.remove_repeated_lines(none),
               packing.pack(none), mixing.mix_sources(none, F.length("text"), F.lit(1.0)), secrets.find_secrets(none, F.col("text")),
               exact_dedup.duplicate_groups(none, F.col("text"))]
    assert all(df.count() == 0 for df in results)

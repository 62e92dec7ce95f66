"""Document operators against brute force on small tables with odd rows."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lendscope.llm import components, exact_dedup, jaccard_join, mixing, packing, repeats, sharding, token_counts, tokens
from lendscope.llm.storage import stored


def test_pieces_are_the_tokens_and_fill_sequences(spark, docs, texts):
    encode = tokens.encoder(open(tokens.default_ranks(), "rb").read())
    rows = packing.pack(packing.token_pieces(docs, size=64), size=64).collect()
    lengths, places = Counter(), defaultdict(list)
    for r in rows:
        lengths[r["doc_id"]] += r["length"]
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert lengths == {i: len(encode.encode_ordinary(t)) + 1 for i, t in texts.items()}
    for place in places.values():
        end = 0
        for offset, length in sorted(place):
            assert offset == end
            end += length
        assert end <= 64
    assert len(places) <= 1.02 * sum(lengths.values()) / 64 + 1
    assert packing.pack(packing.token_pieces(docs.limit(0))).isEmpty()


def test_ids_equal_those_of_the_tokenizers_library(spark):
    # Made-up texts with an added token or a very long run of white space.
    end = "<|endoftext|>"
    odd = [f"one{end}two", end, f" {end}{end} a ", " " * 1_000_100, "a b" + "\n" * 1_000_100 + "c  d", " " * 200_000 + end + "\t" * 100_000 + " e"]
    path = tokens.default_ranks()
    library = Tokenizer.from_file(path.replace(".tiktoken", ".json"))
    expected = {i: library.encode(t).ids for i, t in enumerate(odd)}
    encode = tokens.text_encoder(open(path, "rb").read(), tokens.added_tokens(path))
    assert {i: encode(t) for i, t in enumerate(odd)} == expected
    table = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string")
    pieces = packing.token_pieces(table, size=1 << 30).collect()
    assert {r["doc_id"]: (r["length"], r["ids_crc32"]) for r in pieces} == {i: (len(x) + 1, zlib.crc32(np.array([*x, 0], "<u4"))) for i, x in expected.items()}
    counts = Counter()
    for r in token_counts.section_tokens(table.where("doc_id < 4")).collect():
        counts[r["doc_id"]] += r["n_tokens"]
    assert counts == {i: len(expected[i]) for i in range(4)}


def test_mix_meets_targets(docs, texts):
    rows = mixing.mix(docs).collect()
    sizes = {i: len(re.findall(mixing.WORD, t)) for i, t in texts.items()}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    targets = {r["source_size"]: r["target"] for r in rows}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert all(target <= 3 * size + 1e-6 for size, target in targets.items())
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix(docs.repartition(3)).collect()))
    assert mixing.mix(docs.limit(0)).isEmpty()


def test_one_very_long_document_does_not_miss_the_target(spark):
    # Made-up sources with one document of 50,000 words and 500 of 100 words each.
    rows = [(1000 * s + i, "w " * (100 if i else 50_000), f"s{s}") for s in range(8) for i in range(501)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1,), share=0.7).collect()
    taken = Counter()
    for r in mixed:
        assert r["target"] == pytest.approx(70_000)
        taken[r["doc_id"] // 1000] += r["taken"]
    assert all(abs(words - 70_000) <= 50 for words in taken.values())
    assert {r["copies"] for r in mixed if r["size"] == 50_000} == {0, 1}


def test_whole_copies_come_as_near_as_they_can():
    draw = np.random.default_rng(4)
    for sizes, counts, target, off in (([50_000, 100], [1, 10], 70_000, 17_000), ([100, 1], [1, 10], 90, 10), ([9, 5, 1], [3, 3, 3], 3 * 45, 0), ([300, 200, 7, 1], [4, 90, 50, 2], 20_001, 1)):
        for _ in range(20):
            copies = mixing.whole_copies(np.array(sizes, float), np.array(counts), draw.random(len(sizes)), target, 3)
            assert (copies >= 0).all() and (copies <= 3 * np.array(counts)).all()
            assert abs(copies @ np.array(sizes) - target) <= off


def test_balance_solves_for_the_target():
    sizes, counts = np.array([1.0, 50.0, 20000.0]), np.array([10.0, 40.0, 1.0])
    for share in (0.01, 0.5, 1.0, 2.9):
        tilt = mixing.balance(sizes, counts, share * (sizes * counts).sum(), 3)
        rate = 3 / (1 + 2 * np.exp(np.clip(-tilt * sizes / ((sizes * counts).sum() / counts.sum()), -700, 700)))
        assert (rate * sizes * counts).sum() == pytest.approx(share * (sizes * counts).sum(), rel=1e-6)


@pytest.mark.parametrize("trie_bytes", [256_000_000, 2_000])  # the small one spills
def test_exact_copies(docs, texts, trie_bytes):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t].append(i)
    rows = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(docs, trie_bytes=trie_bytes).collect()}
    assert rows.keys() == texts.keys()
    for i, t in texts.items():
        r = rows[i]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(groups[t]), len(groups[t]), i == max(groups[t]))
        assert r["text_sha256"] == hashlib.sha256(t.encode()).hexdigest()
    assert exact_dedup.exact_duplicates(docs.limit(0)).isEmpty()


def test_rows_that_repeat_an_id_over_partitions(spark):
    rows = [(1, "same"), (2, "same"), (2, "same"), (2, "same"), (2, "other"), (3, "other"), (4, None), (4, "")]
    table = spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), "doc_id long, text string")
    found = Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in exact_dedup.exact_duplicates(table).collect())
    assert found == {(1, 2, 4): 1, (2, 2, 4): 3, (2, 3, 2): 1, (3, 3, 2): 1, (4, 4, 2): 2}
    left = corpus_pipeline.drop_copies(spark, table, "").collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in left) == [(2, "same"), (3, "other"), (4, "")]


def test_chained_sets_are_not_compared_in_one_group(spark, monkeypatch):
    """Each set shares a rare signature with the next, so all are connected; only two are similar."""
    rows = [(s, node, 8, 1, node) for s in range(59) for node in (s, s + 1)]
    placed = spark.createDataFrame(rows, "signature long, node long, size long, needed long, label long")
    sets = spark.createDataFrame([(n, [10 * min(n, 58) + k for k in range(8)]) for n in range(60)], "node long, shingles array<long>")
    blocks = []
    between = jaccard_join._links_between
    monkeypatch.setattr(jaccard_join, "_links_between", lambda placed, *rest: blocks.append(placed.count()) or between(placed, *rest))
    assert [tuple(r) for r in jaccard_join._links_apart(placed, sets, 75).collect()] == [(58, 59)]
    assert blocks == [0]


def test_dense_groups_are_labelled_by_few_edges(spark):
    # Two groups in which each two nodes are linked, and a chain.
    links = [(a, b) for first in (0, 100) for a in range(first, first + 40) for b in range(first, a)] + [(i, i + 1) for i in range(200, 220)]
    edges = spark.createDataFrame(links, "a long, b long")
    assert components.fewer_edges(edges).count() == 39 + 39 + 20
    labels = {r["node"]: r["label"] for r in components.connected_components(edges).collect()}
    assert labels == {i: i // 100 * 100 for i in [*range(40), *range(100, 140), *range(200, 221)]}


def test_stored_steps_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {name for name in disk.getAllFiles().mkString(",").split(",") if "/shuffle_" in name}
    before = shuffled()
    rows = stored(spark.range(10_000).selectExpr("id % 1000 as k").groupBy("k").count(), "counts")
    assert not shuffled() - before
    assert rows.count() == 1000


@pytest.mark.parametrize("few", [0, 3, 20])
def test_near_copies(docs, texts, monkeypatch, few):
    monkeypatch.setattr(jaccard_join, "FEW", few)
    sets = {}
    for i, t in texts.items():
        w = t.encode().lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    top = {i: i for i in sets}

    def root(i):
        return i if top[i] == i else root(top[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and root(a) != root(b):
                top[max(root(a), root(b))] = min(root(a), root(b))
    rows = jaccard_join.near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(s), root(i)) for i, s in sets.items()}


@pytest.mark.parametrize("bucket_bytes", [4_000_000, 5_000])
def test_repeated_passages(docs, texts, monkeypatch, bucket_bytes):
    monkeypatch.setattr(repeats, "WINDOW_BUCKET_BYTES", bucket_bytes)
    monkeypatch.setattr(repeats, "FLUSH_WINDOWS", 20 * bucket_bytes)
    seen, expected = set(), {}
    for i in sorted(texts):
        text = texts[i].encode()
        windows = [text[k : k + 50] for k in range(len(text) - 49)]
        gone = np.zeros(len(text), bool)
        for k, w in enumerate(windows):
            if w in seen:
                gone[k : k + 50] = True
        seen.update(windows)
        kept = bytes(np.frombuffer(text, np.uint8)[~gone])
        expected[i] = (len(text), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest(), kept)
    found = repeats.remove_repeats(docs).collect()
    assert {r["doc_id"]: (*r[1:5], bytes(r["kept"])) for r in found} == expected and len(found) == len(expected)


def test_no_documents_repeat(docs):
    assert repeats.remove_repeats(docs.limit(0)).collect() == []


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_shards_are_even_and_gapless(docs, texts, shards):
    rows = sharding.kd_shards(docs, shards=shards).collect()
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == sorted((i, len(t.encode()) + 8, zlib.crc32(t.encode())) for i, t in texts.items())
    slots, copies, held = defaultdict(list), defaultdict(set), Counter()
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        copies[texts[r["doc_id"]]].add(r["shard"])
        held[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    share = sum(held.values()) / shards
    weights = Counter()
    for t in texts.values():
        weights[t] += len(t.encode()) + 8
    assert all(len(copies[t]) == 1 for t, w in weights.items() if w <= share)
    # One text alone outweighs most shards here; the others are even.
    largest = max(len(t.encode()) for t in texts.values()) + 8
    assert max(held.values()) <= max(1.2 * share, largest + 400)


def test_shards_of_many_copies_are_even(spark):
    # Made-up texts: a third are copies of one, and there are twenty smaller groups of copies.
    rows = [(i, "hot text " * 20 if i % 3 == 0 else f"copy {i % 20} " * 25 if i % 3 == 1 else f"{i} alone " * (i % 40), f"s{i % 5}") for i in range(6000)]
    found = sharding.kd_shards(spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "'en' as lang"), shards=7).toPandas()
    held = found.groupby("shard")["size"].sum()
    assert len(held) == 7 and held.max() < 1.03 * held.min()
    spread = found.groupby(["text_crc32", "size"])["shard"].nunique()
    assert (spread > 1).sum() <= 1 and len(found) == 6000


def test_no_shards(docs):
    assert sharding.kd_shards(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("rule", ["start", "end", "share"])
def test_section_tokens_add_up(docs, texts, rule):
    encode = tokens.encoder(open(tokens.default_ranks(), "rb").read())
    counts = defaultdict(float)
    for r in token_counts.section_tokens(docs, rule).collect():
        counts[r["doc_id"]] += r["n_tokens"]
    assert counts == {i: pytest.approx(len(encode.encode_ordinary(t))) for i, t in texts.items() if t}


def test_border_tokens_follow_the_rule():
    tokens_, sections = np.array([0, 2, 6, 8]), np.array([0, 3, 8])
    assert token_counts.attribute(tokens_, sections, "start").tolist() == [2, 1]
    assert token_counts.attribute(tokens_, sections, "end").tolist() == [1, 2]
    assert token_counts.attribute(tokens_, sections, "share").tolist() == [1.25, 1.75]


def test_stages_keep_the_columns_and_do_their_part(spark, docs, texts):
    rows = docs.selectExpr("*", "'x' as text_sha256", "7 as copies", "1 as n", "true as kept").cache()
    once = corpus_pipeline.drop_copies(spark, rows, "")
    different = {r["text"] or "" for r in once.collect()}
    assert once.columns == rows.columns and once.count() == len(different) == len(set(texts.values()))
    single = corpus_pipeline.drop_near_copies(spark, rows, "")
    groups = {r["component_id"] for r in jaccard_join.near_duplicates(docs).collect()}
    assert single.columns == rows.columns and {r["doc_id"] for r in single.collect()} == groups
    mixed_ = corpus_pipeline.mix_sources(spark, rows, "")
    taken = {r["doc_id"]: r["copies"] for r in mixing.mix(docs).collect() if r["copies"]}
    assert mixed_.columns == rows.columns and Counter(r["doc_id"] for r in mixed_.collect()) == taken
    packed = corpus_pipeline.pack_sequences(spark, rows, "").collect()
    assert {r["doc_id"] for r in packed} == set(texts)

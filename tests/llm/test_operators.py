"""Each training-data operator on small rows, odd ones included, against a plain statement of its result."""

from __future__ import annotations

import itertools
import random
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from postflow.llm import boilerplate, covertree, decontamination, hmm, licenses, maintext, pieces, sharding, simhash, toxicity
from postflow.llm.layouts import labelled_page

DOCS = "doc_id long, text string, source string, score double"
LONG = "long words without end " * 5000
ODD = [(1, None, None, None), (2, "", "a", 0.5), (3, " \n\t", "a", 0.5), (4, "one", "b", None), (4, "one", "b", None), (5, LONG, "c", 1.0), (None, "two words", "c", 1.0)]
"""NULLs in every column, empty and very long texts, repeated rows, and a column named like a result."""


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def prose(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(n))


def test_hmm_scores_are_probabilities_and_beat_single_tokens(spark, odd, none):
    rng = random.Random(1)
    texts = [prose(rng, 40, "abc") if i % 2 else prose(rng, 40, "xyz") for i in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = hmm.score_texts(docs, F.col("doc_id") % 5 != 0).collect()
    unseen = [r for r in rows if not r.learnt]
    assert len(rows) == 300 and sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    counts: dict[str, int] = {}
    for i, t in enumerate(texts):
        if i % 5:
            for w in [*t.split(), ""]:
                counts[w] = counts.get(w, 0) + 1
    total, room = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    for r in rows:
        words = [*texts[r.doc_id].split(), ""]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(sum(np.log10((counts.get(w, 0) + 1) / room) for w in words))
    assert sorted(r.n_tokens for r in hmm.score_texts(odd, F.lit(True)).collect()) == [1, 1, 1, 2, 2, 3, 20001]
    assert hmm.score_texts(none, F.lit(True)).count() == 0
    assert {r.n_known for r in hmm.score_texts(odd, F.lit(None).cast("boolean")).collect()} == {0}


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(2)
    model = hmm.first_model(np.arange(5), 3, 2)
    codes = rng.integers(0, 5, 6)
    paths = np.stack(np.meshgrid(*[range(3)] * 6)).reshape(6, -1).T
    total = sum(model.start[p[0]] * np.prod(model.move[p[:-1], p[1:]]) * np.prod(model.draw[codes, p]) for p in paths)
    assert model.log10_likelihood(codes, np.array([0]), np.array([6]))[0] == pytest.approx(np.log10(total))


def test_expected_counts_sum_over_all_paths():
    rng = np.random.default_rng(7)
    model = hmm.first_model(np.arange(5), 3, 2)
    codes, begin = rng.integers(0, 5, (2, 5)), np.stack([model.start, model.lasting()])
    assert model.lasting() == pytest.approx(model.lasting() @ model.move)
    paths = np.stack(np.meshgrid(*[range(3)] * 5)).reshape(5, -1).T
    first, moves, states = np.zeros((2, 3)), np.zeros((3, 3)), np.zeros((5, 2, 3))
    for row in range(2):
        chance = np.array([begin[row, p[0]] * np.prod(model.move[p[:-1], p[1:]]) * np.prod(model.draw[codes[row], p]) for p in paths])
        for p, share in zip(paths, chance / chance.sum()):
            first[row, p[0]] += share
            np.add.at(moves, (p[:-1], p[1:]), share)
            states[np.arange(5), row, p] += share
    found = model.expected_counts(codes, begin)
    assert all(a == pytest.approx(b) for a, b in zip(found, (first, moves, states)))


def test_training_stretches_cover_all_tokens_once():
    offsets = np.cumsum([3, 0, 1, 128, 129, 600, 1])
    found = list(hmm.stretches(offsets, most=2))
    assert sorted(np.concatenate([at.ravel() for at, _ in found]).tolist()) == list(range(3, offsets[-1]))
    begins = np.concatenate([at[first, 0] for at, first in found])
    assert sorted(begins.tolist()) == sorted(offsets[:-1][np.diff(offsets) > 0].tolist())


def test_fingerprints_follow_their_definition():
    def plain(text):
        words = (text or "").split()
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    rng = random.Random(3)
    for text in [None, "", "one", "one two three", *(prose(rng, rng.randint(4, 60)) for _ in range(30))]:
        assert simhash.fingerprint(text) % (1 << 64) == plain(text)


@pytest.mark.parametrize("block", [1_000_000, 20])
def test_fingerprint_links_connect_what_close_pairs_connect(spark, block):
    rng = random.Random(4)
    prints = set()
    for _ in range(25):
        seed = rng.getrandbits(64)
        for _ in range(12):
            seed_copy = seed
            for bit in rng.sample(range(64), rng.randint(0, 6)):
                seed_copy ^= 1 << bit
            prints.add(seed_copy)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    links = simhash.near_links(spark.createDataFrame([(signed(p),) for p in prints], "p long"), block=block).collect()

    def parts(pairs):
        root = {p: p for p in prints}
        for a, b in pairs:
            old, new = root[a], root[b]
            root = {k: new if v == old else v for k, v in root.items()}
        return sorted(sorted(k for k in root if root[k] == r) for r in set(root.values()))

    close = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4]
    assert all(((r.a ^ r.b) % (1 << 64)).bit_count() <= 4 for r in links)
    assert parts(close) == parts([(r.a % (1 << 64), r.b % (1 << 64)) for r in links])


def test_large_groups_of_fingerprints_take_seconds():
    rng = np.random.default_rng(12)
    shared = np.uint64((1 << 25) - 1)
    far = rng.integers(0, 1 << 63, 100_000, np.uint64) | shared
    near = far[:5000] ^ np.uint64(1 << 40) ^ np.uint64(1 << 60)
    chain = np.bitwise_xor.accumulate(np.uint64(7) << rng.integers(25, 61, 3000).astype(np.uint64)) | shared
    began = time.process_time()
    links = np.array(simhash.link_group(np.unique(np.concatenate([far, near, chain])), 4), np.uint64)
    assert time.process_time() - began < 30
    assert (np.bitwise_count(links[:, 0] ^ links[:, 1]) <= 4).all()
    root: dict[int, int] = {}

    def top(x: int) -> int:
        while root.get(x, x) != x:
            x = root[x]
        return x

    for a, b in links.tolist():
        root[top(a)] = top(b)
    assert all(top(a) == top(b) for a, b in zip(far[:5000].tolist(), near.tolist()))
    assert len({top(x) for x in chain.tolist()}) == 1


@pytest.mark.parametrize("most_bits", [1, 4, 7])
def test_sparse_groups_have_the_links_of_a_full_comparison(most_bits):
    rng = np.random.default_rng(13)
    for bits in (14, 22, 40):
        x = np.unique(rng.integers(0, 1 << bits, 700, np.uint64) << np.uint64(9))
        part, found = np.arange(len(x)), np.arange(len(x))
        covertree.join_parts(part, *np.nonzero(np.bitwise_count(x[:, None] ^ x) <= most_bits))
        links = simhash.link_sparse(x, most_bits)
        if links:
            covertree.join_parts(found, *np.searchsorted(x, np.array(links, np.uint64).T))
        assert (part == found).all()


def test_near_duplicates_of_odd_rows(odd, none):
    found = simhash.near_duplicates(odd).collect()
    assert len(found) == 7 and {r.component for r in found if r.fingerprint == 0} == {1}
    assert simhash.near_duplicates(none).count() == 0


def smallest_reachable(linked: np.ndarray) -> list[int]:
    """Of a matrix of links: the first row that each row reaches."""
    part = np.arange(len(linked))
    while True:
        now = np.minimum(part, np.where(linked, part, len(part)).min(1))
        if (now == part).all():
            return part.tolist()
        part = now


def test_vectors_visit_only_cells_that_may_hold_a_partner(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 16))
    x = centres[rng.integers(0, 40, 1200)] + rng.normal(size=(1200, 16)) * rng.choice([0.02, 0.1, 0.2], (1200, 1))
    df = spark.createDataFrame([(i, v.tolist(), "a") for i, v in enumerate(x)], "vec_id long, embedding array<double>, label string")
    close = covertree.unit(x) @ covertree.unit(x).T >= 0.98
    np.fill_diagonal(close, False)
    found = {r.vec_id: r for r in covertree.near_vectors(df, block=100).collect()}
    assert [found[i].n_links for i in range(1200)] == close.sum(1).tolist()
    assert [found[i].component for i in range(1200)] == smallest_reachable(close)
    distinct = df.select(F.struct("label").alias("g"), "embedding", F.col("vec_id").alias("id"), F.lit(1).alias("copies"))
    placed = covertree.in_cells(distinct, 0.98, 100)
    assert placed.filter("own").count() == 1200
    # If all blocks met, each vector would go to 12.
    assert placed.count() < 3 * 1200


def test_vector_links_equal_a_full_comparison(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(60, 8))
    for i in range(30):
        x[i] = x[30 + i % 6] * 2 + rng.normal(size=8) * rng.choice([0.0, 0.1, 0.3])
    label = [i % 2 for i in range(60)]
    bad = [None, [], [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [float("inf")] * 8]
    rows = [(i, v.tolist(), k) for i, (v, k) in enumerate(zip(x, label))] + [(60 + i, v, 0) for i, v in enumerate(bad)] + [(70, x[0].tolist(), None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    close = (unit @ unit.T >= 0.98) & (np.array(label)[:, None] == label) & ~np.eye(60, dtype=bool)
    for block in (4096, 7):
        found = {r.vec_id: r for r in covertree.near_vectors(df, block=block).collect()}
        assert len(found) == len(rows)
        assert [found[i].n_links for i in range(60)] == close.sum(1).tolist()
        assert all(r.n_links == 0 and r.component == i for i, r in found.items() if i >= 60)
        assert [found[i].component for i in range(60)] == smallest_reachable(close)
    assert covertree.near_vectors(df.limit(0)).count() == 0


def test_shared_lines_stay_in_the_first_document(spark, odd, none):
    rows = [(i, f"own line number {i}\nshared by many sites\n a b", f"s{i % 6}") for i in range(12)] + [(20, "on four sites only", f"s{i}") for i in range(4)]
    found = boilerplate.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"), removed="gone").collect()
    assert {r.doc_id: r.text for r in found if r.doc_id < 12} == {
        i: f"own line number {i}" + ("\nshared by many sites\n a b" if i == 0 else "") for i in range(12)
    }
    assert all(r.gone == (2 if 0 < r.doc_id < 12 else 0) for r in found)
    assert sorted(map(str, boilerplate.remove_boilerplate(odd).collect())) == sorted(map(str, odd.collect()))
    assert boilerplate.remove_boilerplate(none).columns == none.columns


def test_short_lines_are_shared_lines_too(spark):
    shared = ["Read more", "首页", "  x", "this line is on enough sites for a sketch to decide"]
    rows = [(i, "\n".join([*shared, "", f"own {i // 2}", "four"[: i % 4 + 1]]), f"s{i % 12}") for i in range(24)]
    found = boilerplate.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"), removed="source").collect()
    assert {r.doc_id: r.text for r in found} == {
        i: "\n".join([*(shared if i == 0 else []), "", f"own {i // 2}", "four"[: i % 4 + 1]]) for i in range(24)
    }
    assert {r.source for r in found if r.doc_id} == {4}


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.read_vocabulary(pieces.default_path())


def test_pieces_round_trip(spark, odd, none, vocabulary):
    rng = random.Random(6)
    texts = ["".join(rng.choice("ab  \n▁é漢😀the") for _ in range(rng.randint(0, 40))) for _ in range(200)]
    automaton, decoder = pieces.PieceAutomaton(vocabulary), pieces.PieceDecoder(vocabulary)
    assert [decoder.decode(automaton.encode(t)) for t in texts] == texts
    found = pieces.encoded(odd, vocabulary)
    back = found.select(pieces.decode(spark, F.col("token_ids"), vocabulary).alias("t"))
    assert sorted(r.t for r in back.collect()) == sorted(t or "" for _, t, *_ in ODD)
    both = pieces.encoded_and_back(odd, vocabulary)
    assert both.filter("exact").drop("exact").exceptAll(found).isEmpty() and both.filter("exact").count() == len(ODD)
    assert pieces.encoded(none, vocabulary).count() == pieces.encoded_and_back(none, vocabulary).count() == 0


def test_large_batches_become_python_objects_a_slice_at_a_time(vocabulary, monkeypatch):
    ids = pa.array([list(range(1000, 3000))] * 500, pa.list_(pa.int32()))
    tracemalloc.start()
    assert all(len(i) == 2000 for i in pieces.id_lists(ids))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < ids.nbytes / 4
    monkeypatch.setattr(pieces, "SLICE_BYTES", 64)
    texts = pa.array(["the end", None, "", "é 漢" * 40, "▁ a  b "] * 20)
    cut = list(pieces.slices(iter([texts, texts[:0]])))
    assert len(cut) > 20 and pa.concat_arrays(cut).equals(texts)
    automaton, decoder = pieces.PieceAutomaton(vocabulary), pieces.PieceDecoder(vocabulary)
    found = pa.concat_arrays([pieces.ids_and_exact(automaton, decoder, t) for t in cut])
    assert found.to_pylist() == [{"ids": automaton.encode(t), "exact": True} for t in texts.to_pylist()]
    lists = [i for part in pieces.slices(iter([found.field("ids")])) for i in pieces.id_lists(part)]
    assert lists == found.field("ids").to_pylist()


def test_pieces_have_the_best_score(vocabulary):
    automaton = pieces.PieceAutomaton(vocabulary)
    score = {i: s for i, s in vocabulary.pieces.values()}
    rng = random.Random(7)
    for _ in range(100):
        word = "▁" + "".join(rng.choice(["the", "in", "g", "ation", "x", "qu"]) for _ in range(5))
        best = [0.0]
        for end in range(1, len(word) + 1):
            best.append(max(best[i] + vocabulary.pieces[word[i:end]][1] for i in range(end) if word[i:end] in vocabulary.pieces))
        assert sum(score[i] for i in automaton.best(word)) == pytest.approx(best[-1])


def test_overlap_equals_a_search_for_every_window(spark, odd, none):
    rng = random.Random(8)
    items = [(i, " ".join(rng.choice("abc") for _ in range(rng.randint(0, 9)))) for i in range(6)] + [(None, "z z"), (9, None)]
    docs = [(i, " ".join(rng.choice("abcz") for _ in range(rng.randint(0, 40)))) for i in range(60)]

    def plain(text):
        words, hit, ids = text.split(), set(), set()
        for name, item in items:
            own = (item or "").split()
            size = min(4, len(own))
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    ids |= {str(name)} - {"None"}
        return len(words), len(hit), sorted(ids)

    df, tests = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for most in (1_000_000, 12):
        found = decontamination.with_overlap(df, tests, "o", window=4, most_words=most).select("text", "o", decontamination.hit_words(F.col("o")).alias("hit"))
        assert [(r.o.n_words, r.hit, r.o["items"]) for r in found.collect()] == [plain(r.text) for r in found.select("text").collect()]
    assert decontamination.decontaminate(odd, tests).count() == 7
    assert decontamination.decontaminate(odd, tests.limit(0)).count() == 7
    assert decontamination.decontaminate(none, tests).columns == none.columns


def test_main_text_of_unseen_layout_mixes(spark):
    field = maintext.default_field(pages=400)
    rng = random.Random(9)
    pages = [labelled_page(rng) for _ in range(100)]
    rows = [(i, page) for i, (page, _) in enumerate(pages)] + [(100, None), (101, ""), (102, "<p"), (103, "</b>&amp;<script>x")]
    df = spark.createDataFrame(rows, "i int, html string").select("i", maintext.main_text(F.col("html"), field).alias("text"))
    found = {r.i: r.text for r in df.collect()}
    assert sum(found[i] == "\n".join(main) for i, (_, main) in enumerate(pages)) >= 95
    assert found[100] == found[101] == ""


@pytest.mark.parametrize(("page", "blocks"), [
    ("<p title=don't>First.</p><p>It's the second.</p>", ["First.", "It's the second."]),
    ('<p>one <img alt="5" tall"> two</p><p>three', ["one two", "three"]),
    ('<p class="a > b" id=\'c > d\'>one</p>', ["one"]),
    ('<p title="never closed>one</p><p>two</p>', ["one", "two"]),
    ("a<!-->b<!-- x > y -->c<!-- d", ["abc"]),
    ("1 < 2 <b", ["1 < 2 <b"]),
    ("<i>a<div>b</i>c</div>", ["a", "bc"]),
])
def test_broken_markup_keeps_its_text(page, blocks):
    assert [b.text for b in maintext.read_blocks(page)] == blocks


@pytest.mark.parametrize("page", [
    "<div class='a'>" * 100_000 + "text" + "</div>" * 100_000, "<p>text" * 100_000, "<a <b " * 100_000, "<b>" * 50_000 + "<hr>text</i>" * 50_000,
    '<a b=">"' * 100_000, "<select>" + "<option>text" * 100_000, "<b>" + "<div>text</b>" * 100_000,
])
def test_long_broken_pages_take_seconds(page):
    began = time.process_time()
    maintext.read_blocks(page, frozenset())
    assert time.process_time() - began < 20


def test_labels_of_blocks_are_the_best_as_a_whole():
    rng = random.Random(11)
    for _ in range(50):
        field = maintext.PageField({f: rng.uniform(-2, 2) for f in "abc"}, rng.uniform(-1, 1))
        blocks = [maintext.Block("x", tuple(rng.sample("abc", 2))) for _ in range(rng.randint(1, 7))]
        total = lambda labels: sum(s for s, y in zip(field.scores(blocks), labels) if y) + field.same * sum(a == b for a, b in zip(labels, labels[1:]))
        best = max(total(labels) for labels in itertools.product([False, True], repeat=len(blocks)))
        assert total(field.decode(blocks)) == pytest.approx(best)


def test_test_items_are_cut_out_of_documents(spark, odd, none):
    own = " ".join(f"w{i}" for i in range(30))
    item = "What is, in short, the capital of Örtland"
    texts = [f"{own}: {item}? é {own}.", f"{item}? {own}", own, f"{item} {item} w1 w2", f"w1 w2 w3 w4 w5 w6 w7 w8 w9 {item}", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tests = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r.doc_id: r.text for r in decontamination.remove_overlap(docs, tests).collect()}
    assert found == {0: f"{own}: ? é {own}.", 1: f"? {own}", 2: own, 5: None}
    assert sorted(map(str, decontamination.remove_overlap(odd, tests).collect())) == sorted(map(str, odd.collect()))
    assert decontamination.remove_overlap(none, tests).columns == none.columns


@pytest.mark.parametrize("body", ["<body><p>One.</p>", "<p>One.</p>", "<a href='/x'>One.</a>", "One.", "<noscript><img src='x'></noscript><body>One."])
def test_a_head_may_be_left_open(body):
    head = "<html><head><meta charset='utf-8'>\n<title>T</title><style>p {}</style><noscript><link href='x'></noscript>"
    left_open, closed = (maintext.read_blocks(f"{head}{end}{body}<div>Two.</div></body></html>") for end in ("", "</head>"))
    assert [b.text for b in left_open] == ["One.", "Two."]
    assert left_open == closed


def test_shards_fit_their_limit(spark, odd):
    rows = [(i % 50, 10) for i in range(500)] + [(1000, 300), (1001, None)] + [(7, 10)] * 300
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, size int"), "doc_id", "size", 100).collect()
    sizes: dict[str, list[int]] = {}
    for r in found:
        sizes.setdefault(r.shard, []).append(r.size or 0)
    assert len(found) == len(rows)
    assert all(sum(s) <= 100 or len(s) == 1 for s in sizes.values())
    assert all(r.shard_bytes == sum(sizes[r.shard]) and r.shard_rows == len(sizes[r.shard]) for r in found)
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)
    sized = odd.withColumn("shard", F.length("text"))
    assert sharding.assign_shards(sized, "doc_id", "shard", 1 << 40).count() == 7
    assert sharding.assign_shards(sized.limit(0), "doc_id", "score", 5).count() == 0


def test_whole_rows_are_written_by_shard(spark, odd, tmp_path):
    assigned = sharding.assign_shards(odd.withColumn("shard", F.length("text")), "doc_id", "shard", 20)
    assert assigned.columns == [*odd.columns, "shard", "shard_bytes", "shard_rows"]
    sharding.write_shards(assigned, f"{tmp_path}/shards")
    written = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted(map(str, written.select(odd.columns).collect())) == sorted(map(str, odd.collect()))
    assert written.select("prefix", "shard").distinct().count() == written.select("shard").distinct().count() > 1


def test_license_templates(spark):
    templates = {"x": "made by {{2}} in [[the year]] 2020", "cc": "cc by"}
    texts = ["Made by A B in 2020.", "made by a in the year 2020", "made by a b c in 2020", "made by in the 2020", "CC-BY, cc by\ncc", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").coalesce(1)
    found = [r.f for r in df.select(licenses.licenses(F.col("t"), templates).alias("f")).collect()]
    assert [f.names for f in found] == [["x"], ["x"], [], [], ["cc", "cc"], [], []]
    assert found[4].starts == [0, 2] and [f.n_words for f in found] == [6, 7, 7, 5, 5, 0, 0]


@pytest.mark.parametrize(("name", "text", "needed"), [
    ("bsd-3-clause", "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products\n"
     "derived from this software without specific prior written permission.", "endorse"),
    ("isc-text", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,\n"
     "provided that the above copyright notice and this permission notice appear in all copies.", "fee"),
    ("isc-text", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above copyright notice and this permission notice appear in all copies.", "all"),
    ("zlib-text", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
     "and redistribute it freely, subject to the following restrictions:", "commercial"),
    ("apache-2.0-text", "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide, "
     "non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of, publicly display, "
     "publicly perform, sublicense, and distribute the Work and such Derivative Works in Source or Object form.", "irrevocable"),
    ("agpl", "under the terms of the GNU Affero General Public License as published by", "Affero"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "2"),
    ("mpl-2.0", "Mozilla Public License Version 2.0", "Public"),
    ("cc0-1.0", "CC0 1.0 Universal", "1"),
    ("cc0-waiver", "the author has waived all copyright and related or neighboring rights to this work", "neighboring"),
    ("unlicense", "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy, modify, publish, use, "
     "compile, sell, or\ndistribute this software, either in source code form or as a compiled\nbinary, for any purpose, commercial or "
     "non-commercial, and by any\nmeans.", "compile"),
])
def test_license_texts_are_found_only_with_their_wording(name, text, needed):
    automaton = licenses.TemplateAutomaton.compile(licenses.NOTICES)
    names = lambda t: {found for found, *_ in automaton.find(licenses.plain_words(t))}
    assert name in names(text)
    assert name not in names(text.replace(needed, "other", 1))


def test_toxicity_learns_spellings(spark, odd, none):
    rng = random.Random(10)
    # Invented insults: one stem with many endings.
    insult = lambda: "grumblo" + "".join(rng.choice("aeiou") for _ in range(3))
    common = prose(rng, 500).split()
    clean = lambda: " ".join(rng.choices(common, k=60))
    rows = [(i, clean() + (" " + insult() if i % 4 == 0 else "") + " " + clean(), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.filter("doc_id < 300").select("doc_id", "toxic"))
    scores = model.scores([t for _, t, _ in rows[300:]])
    right = (scores >= 0.7) == np.array([y == 1 for *_, y in rows[300:]])
    assert right.mean() >= 0.95
    assert all(0 <= r.s <= 1 for r in odd.select(toxicity.toxicity(F.col("text"), model).alias("s")).collect())
    late = [clean() * 30 + " " + insult() + " " + clean() if y else clean() for *_, y in rows[:200]]
    assert (toxicity.train(late, [y for *_, y in rows[:200]]).scores(late) >= 0.7).tolist() == [y == 1 for *_, y in rows[:200]]
    untaught = toxicity.fit(none, docs)
    assert len(set(untaught.scores(["a", "", None]))) == 1

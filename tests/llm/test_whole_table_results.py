"""The manifest, packing and whitening jobs over small tables with odd rows, against plain statements of their results."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postflow.llm import merkle, packing, queries, whitening

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents() -> list[tuple]:
    """Made-up rows: NULLs in each column, empty and very long texts, repeated texts, and one source that holds most rows."""
    rng = random.Random(5)
    text = lambda: "".join(rng.choice(["word ", "Straße ", "line\n", "\n", "don't ", "<|endoftext|>", "日本 "]) for _ in range(rng.choice([1, 30, 300])))
    rows = [(i, text(), rng.choice(["en", None]), rng.choice(["big", "big", "big", "a", "é", "z.org", None]), rng.randint(0, 99)) for i in range(3200)]
    return rows + [(4000, None, None, None, None), (4001, "", "", "", 0), (4002, "long words\n" * 60_000, "en", "a", 1), (-7, "same", "en", "only", 4), (4003, "same", "en", "big", 4)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(documents(), DOCS).repartition(5).write.parquet(f"{path}/documents.parquet")
    return path


def joined(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def row_hash(row: tuple, text: str | None) -> str:
    doc_id, _, lang, source, n_chars = row
    return joined(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([joined(*out[-1][i : i + 3]) for i in range(0, len(out[-1]), 3)])
    return out


def climbed(tree: list[list[str]], at: int, node: str) -> tuple[list[str], str]:
    """The siblings on the way up from a place, and the top with another node there."""
    siblings = []
    for row in tree[:-1]:
        run = row[at - at % 3 : at - at % 3 + 3]
        siblings += run[: at % 3] + run[at % 3 + 1 :]
        node = joined(*run[: at % 3], node, *run[at % 3 + 1 :])
        at //= 3
    return siblings, node


def test_manifest_equals_trees_built_whole(spark, folder):
    sources = defaultdict(list)
    for row in sorted(documents()):
        sources[row[3]].append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    assert len(sources["big"]) < 3**merkle.LEVELS < len(documents())
    trees = {s: levels([row_hash(r, r[1]) for r in sources[s]]) for s in names}
    top = levels([trees[s][-1][0] for s in names])
    want = {}
    for place, s in enumerate(names):
        for at, row in enumerate(sources[s]):
            text = row[1].replace("\n", "") if row[1] and zlib.crc32(str(row[0]).encode()) % 2 == 0 else row[1]
            own, node = climbed(trees[s], at, row_hash(row, text))
            above, folded = climbed(top, place, node)
            want[row[0]] = (trees[s][0][at], trees[s][-1][0], top[-1][0], joined(*own, *above), folded, folded == top[-1][0])
    got = queries.merkle_manifest(spark, folder).collect()
    assert len(got) == len(want) and {r[0]: tuple(r)[1:] for r in got} == want
    assert 0 < sum(r.verified for r in got) < len(got)


def test_manifest_of_many_layers_and_of_odd_tables(spark):
    rows = spark.range(40).select(F.col("id").alias("k"), F.when(F.col("id") < 30, "a").otherwise(F.col("id").cast("string")).alias("g"), F.lit(1).alias("hash"))
    leaf = merkle.row_hash(F.col("k"))
    leaves = [joined(f"{len(str(i))}:{i}") for i in range(40)]
    root = levels([*(leaves[i] for i in range(30, 40)), levels(leaves[:30])[-1][0]])[-1][0]
    found = merkle.manifest(rows, "k", "g", leaf, levels=1).collect()
    assert len(found) == 40 and {(r.root, r.folded_root) for r in found} == {(root, root)}
    assert merkle.manifest(rows.limit(0), "k", "g", leaf).count() == 0
    twice = merkle.manifest(rows.filter("k = 1 OR k = 35").withColumn("k", F.lit(None).cast("long")).unionByName(rows.filter("k = 1")), "k", "g", leaf, F.when(F.col("k") == 1, "x")).collect()
    assert sorted((r.key is None, r.root == r.folded_root) for r in twice) == [(False, False), (True, True), (True, True)]


def test_packing_keeps_every_token_once_and_pads_little(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {row[0]: [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 1] for row in documents()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_documents(spark, folder).collect():
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert (r.length, r.doc_tokens, r.ids_crc32) == (len(part), len(ids[r.doc_id]), zlib.crc32(np.array(part, "<u4").tobytes()))
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == ids.keys()
    for parts, size in [(sorted(p), len(ids[k])) for k, p in pieces.items()] + [(sorted(s), None) for s in sequences.values()]:
        ends = [0, *(a + b for a, b in parts)]
        assert [a for a, _ in parts] == ends[:-1] and (ends[-1] == size if size else ends[-1] <= 2048)
    assert len(sequences) <= 1.01 * sum(map(len, ids.values())) / 2048 + 1


def test_each_piece_goes_into_the_tightest_window():
    rng = random.Random(2)
    windows, room = packing.Windows(100), []
    for size in sorted((rng.randint(0, 100) for _ in range(800)), reverse=True):
        fits = [r for r in room if r >= size and r]
        number, offset = windows.place(size)
        if fits:
            assert room[number] == min(fits) and offset == 100 - room[number]
        else:
            assert (number, offset) == (len(room), 0)
            room.append(100)
        room[number] -= size
    with pytest.raises(ValueError):
        windows.place(101)


def test_packing_odd_pieces_and_reading_sequences_back(spark):
    docs = spark.createDataFrame([(1, "one two three"), (1, "one two three"), (None, None), (2, "x " * 3000)], "doc_id long, text string")
    pieces = packing.token_pieces(docs, packing.read_ranks(), window=16).withColumn("offset", F.lit("own")).withColumn("row", F.lit(None).cast("int"))
    packed = packing.pack(pieces, window=16)
    assert dict(packed.dtypes)["offset"] == "bigint" and "row" in packed.columns
    read = [i for r in packing.sequences(packed).collect() for i in r.ids]
    encoder = packing.Encoder(packing.read_ranks())
    assert sorted(read) == sorted(int(i) for r in docs.collect() for i in encoder.ids(r.text))
    assert packing.pack(packing.token_pieces(docs.limit(0), packing.read_ranks())).count() == 0
    sizes = spark.createDataFrame([(None,), (0,), (5,)], "length int")
    assert sorted((r.sequence_id, r.offset, r.length or 0) for r in packing.pack(sizes).collect()) == [(0, 0, 5), (0, 5, 0), (0, 5, 0)]


def test_eigenvectors_of_close_equal_and_missing_variances():
    rng = np.random.default_rng(4)
    for values in ([3.0], [2.0, 2.0], [0.0] * 4, [5.0] * 6 + [1.0] * 5 + [0.0] * 7, list(rng.uniform(0, 1, 50)), [1, 1 + 1e-9, 1 + 2e-9, 7]):
        turn = np.linalg.qr(rng.normal(size=(len(values), len(values))))[0]
        a = turn * values @ turn.T
        e, v = whitening.eigen((a + a.T) / 2)
        assert np.allclose(e, sorted(values, reverse=True), atol=1e-13) and np.allclose(v.T @ v, np.eye(len(v)), atol=1e-13)
        assert np.allclose(a @ v, v * e, atol=1e-13)


def test_whitened_vectors(spark, tmp_path):
    rng = np.random.default_rng(6)
    good = (rng.normal(size=(300, 40)) @ rng.normal(size=(40, 40))).astype(np.float32)
    rows = [(i, v.tolist(), i) for i, v in enumerate(good)] + [(299, good[3].tolist(), None)]
    odd = [None, [], [1.0] * 39, [None] * 40, [float("nan")] + [0.0] * 39, [float("inf")] * 40]
    spark.createDataFrame(rows + [(1000 + i, v, 1) for i, v in enumerate(odd)], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    x = np.floor(64 * np.vstack([good, good[3:4]]).astype(float)).astype(int) + 1_000_000
    n, total = len(x), x.sum(0)
    apart = x - 1_000_000 - (total - 1_000_000 * n) / n
    cov = apart.T @ apart / n
    e, v = np.linalg.eigh(cov)
    white = apart @ v[:, ::-1][:, :32] / np.sqrt(e[::-1][:32])
    got = queries.whitened_vectors(spark, str(tmp_path)).toPandas()
    assert got.columns.tolist() == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert len(got) == 32 * n and set(got.n) == {n} and got.identity_error.nunique() == 1 and got.identity_error.max() < 1e-9
    once = got[got.vec_id < 299].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(once * np.sign((once * white[:299]).sum(0)), white[:299], atol=1e-9)
    assert np.allclose(got.drop_duplicates("component").sort_values("component").explained, e[::-1][:32] / e.sum(), rtol=1e-9)
    deviations = got.drop_duplicates("vec_id").set_index("vec_id").deviation
    assert all(deviations[i] == sum((n * int(a) - int(b)) ** 2 for a, b in zip(x[i], total)) for i in range(299))


def test_whitening_without_variance_and_without_rows(spark):
    rows = lambda *vectors: spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "key long, x array<long>")
    assert whitening.whiten(rows(None), "key", "x", 3).count() == 0
    assert [r.whitened for r in whitening.whiten(rows([1, 2], [1, 2]), "key", "x", 3).collect()] == [[], []]
    line = whitening.whiten(rows([1, 5], [3, 5], [1 << 61, 5]), "key", "x", 3).collect()
    assert {len(r.whitened) for r in line} == {1} and {r.deviation for r in line} == {None}
    some = whitening.whiten(rows([1, 5], [3, 5], [5, 5]), "key", "x", 3).collect()
    assert [r.deviation for r in sorted(some)] == [36, 0, 36] and {r.n for r in some} == {3}

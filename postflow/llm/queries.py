"""The training-data jobs over a folder of tables (``documents``, ``labels``, ``benchmark``, ``embeddings``, ``pages``).

Each function takes the session and the folder, runs one operator over the whole
table with its production parameters, and returns one row per input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm import boilerplate, covertree, decontamination, hmm, licenses, maintext, merkle, packing, pieces, sharding, simhash, toxicity, whitening
from postflow.session import work_dir
from postflow.sources.tables import read_table

SHARD_BYTES = 64 << 20


def fold(key: Column, of: int) -> Column:
    """Which of ``of`` folds a row is in, by its id."""
    return F.crc32(key.cast("string").cast("binary")) % of


def toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """The model learnt from labelled documents outside the held-out fold (fold 1 of 3)."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic").filter(fold(F.col("doc_id"), 3) != 1)
    return toxicity.fit(read_table(spark, sf_dir, "documents"), labels)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, and whether it reaches 0.7."""
    score = toxicity.toxicity(F.col("text"), toxicity_model(spark, sf_dir))
    scored = read_table(spark, sf_dir, "documents").select("doc_id", score.alias("score"))
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def lines_shared_by_sites(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without lines that five sites or more share, and how many lines went."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    return boilerplate.remove_boilerplate(docs, removed="n_removed").select("doc_id", "text", "n_removed")


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and the first document that near-duplicate links reach."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), F.col("component").alias("component_id"))


def piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether they decode to exactly its text."""
    return pieces.encoded_and_back(read_table(spark, sf_dir, "documents"), pieces.read_vocabulary(pieces.default_path()))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stands in test items, in which, and whether that contaminates it."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = decontamination.with_overlap(docs, read_table(spark, sf_dir, "benchmark"), "found").select("doc_id", "found")
    o = F.col("found")
    return found.select(
        "doc_id", o["n_words"].alias("n_words"), decontamination.hit_words(o).alias("n_hit"), F.size(o["items"]).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", o["items"]), 256).alias("items_sha256"), decontamination.contaminated(o).alias("contaminated"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents into shards, none over 64 MB of text, and return which document is in which."""
    docs = read_table(spark, sf_dir, "documents").withColumn("n_bytes", F.octet_length("text").cast("long"))
    path = work_dir(spark, "shards")
    sharding.write_shards(sharding.assign_shards(docs, "doc_id", "n_bytes", SHARD_BYTES), path)
    return spark.read.parquet(path).select("doc_id", "n_bytes", "shard", "shard_bytes", "shard_rows")


def text_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The log10 probability of every document, by a model of those outside the held-out fold (fold 2 of 7)."""
    held_out = fold(F.col("doc_id"), 7) == 2
    return hmm.score_texts(read_table(spark, sf_dir, "documents"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def vector_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector's near-duplicate links, the first vector that they reach, and whether it is that one."""
    found = covertree.near_vectors(read_table(spark, sf_dir, "embeddings"))
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"), (F.col("vec_id") == F.col("component")).alias("kept"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    text = maintext.main_text(F.col("html"), maintext.default_field())
    found = read_table(spark, sf_dir, "pages").select("page_id", "url", text.alias("text"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that every document names, and the notices that it carries.

    ``score`` is 1 for a document with a whole notice or licence text, 0.5 for
    one that only names a licence, and 0 for all others.
    """
    found = licenses.licenses(F.col("text"), licenses.PHRASES | licenses.NOTICES)
    scanned = read_table(spark, sf_dir, "documents").select("doc_id", found.alias("f"))
    is_name = lambda n: n.isin(*licenses.PHRASES)
    places = F.filter(F.arrays_zip(F.col("f.names").alias("name"), F.col("f.starts").alias("start")), lambda p: is_name(p["name"]))
    joined = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    base = F.col("base")
    return scanned.select("doc_id", "f", places.alias("base")).select(
        "doc_id", "f.n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(base["start"]).cast("long").alias("first_word"), F.array_max(base["start"]).cast("long").alias("last_word"),
        joined(base["name"]).alias("base_labels"), joined(F.col("f.names")).alias("labels"),
        F.when(F.exists("f.names", lambda n: ~is_name(n)), 1.0).when(F.size(base) > 0, 0.5).otherwise(0.0).alias("score"),
    )


def merkle_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The manifest of all documents by source, checked against a copy that lost the line breaks of every other text."""
    docs = read_table(spark, sf_dir, "documents")
    row = lambda text: merkle.row_hash(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], text)
    copied = F.when(fold(F.col("doc_id"), 2) == 0, row(F.replace("text", F.lit("\n"), F.lit(""))))
    found = merkle.manifest(docs, "doc_id", "source", row(F.col("text")), copied)
    return found.select(
        F.col("key").alias("doc_id"), "leaf", F.col("group_root").alias("subroot"), "root", F.sha2("proof", 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where the tokens of every document are in training sequences of 2,048 tokens."""
    pieces = packing.token_pieces(read_table(spark, sf_dir, "documents"), packing.read_ranks()).drop("ids")
    return packing.pack(pieces).withColumnRenamed("key", "doc_id")


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 32 whitened components of every vector, in steps of 1/64."""
    rows = read_table(spark, sf_dir, "embeddings").select("vec_id", whitening.fixed_point(F.col("embedding"), 64, 1_000_000).alias("x"))
    found = whitening.whiten(rows, "vec_id", "x", most=32)
    one = found.select(
        F.col("key").alias("vec_id"), "n", "deviation", "identity_error", "explained", F.posexplode("whitened").alias("at", "whitened")
    )
    return one.select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", F.get("explained", F.col("at")).alias("explained"), "identity_error"
    )

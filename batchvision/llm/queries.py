"""The text operators applied to the stored tables, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table
from . import (copies, jaccard, language_model, licenses, manifest, neighbours, packing, repeats, runs, sharding,
               templates, tokens, toxicity)

DOCUMENT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(col, parts: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(col.cast("string").cast("binary")) % parts


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes, alike in source, language and length."""
    docs = read_table(spark, tables_dir, "documents")
    dims = {"source": sharding.category("source"), "lang": sharding.category("lang"),
            "n_chars": sharding.magnitude("n_chars")}
    return sharding.shard_by_metadata(docs, dims, shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents."""
    return tokens.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License names and notices in all documents; base places are the exact short names."""
    found = licenses.scan_notices(read_table(spark, tables_dir, "documents"))
    names = [n.words for n in licenses.NAMES]
    base = F.filter("spans", lambda s: s["notice"].isin(names) & (s["edits"] == 0))
    starts = F.transform("base", lambda s: s["first_word"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    share = lambda s: 1 - s["edits"] / F.length(s["notice"])
    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels("base").alias("base_labels"), labels("spans").alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", share)), F.lit(0.0)).alias("score"), "spans")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    scores = toxicity.score(docs, toxicity.fit(docs, labels.where(fold(F.col("doc_id"), 3) != 1)))
    return scores.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score", "predicted",
                         "clear_windows")


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens along a Hilbert curve."""
    return packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"),
                        with_ids=False)


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents whose 5-word shingles are linked by a Jaccard similarity of 0.8 or more."""
    return jaccard.jaccard_classes(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents hold, verbatim or with other numbers, names or units."""
    return templates.find_benchmark_items(read_table(spark, tables_dir, "documents"),
                                          read_table(spark, tables_dir, "benchmark"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps after 50-byte strings of earlier documents are removed."""
    kept = repeats.remove_repeats(read_table(spark, tables_dir, "documents"), with_text=False)
    return kept.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings linked by a cosine similarity of 0.9 or more."""
    return neighbours.near_duplicates(read_table(spark, tables_dir, "embeddings"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents, learned from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    return language_model.score_texts(docs, fold(docs["doc_id"], 5) != 1)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with equal texts, of which the one with the largest id stays."""
    docs = read_table(spark, tables_dir, "documents")
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return copies.mark_copies(docs.withColumn("text_sha256", digest), carry=("text_sha256",))


def tampered_rows(rows: DataFrame) -> DataFrame:
    """The manifest of documents by language, checked against rows with a changed leaf in ``changed_leaf``."""
    return manifest.build_manifest(rows).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", F.col("version_root").alias("folded_root"), "verified",
        "copied")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of each text, the one that repeats most often, and digests of all runs and of the collapsed text."""
    found = runs.collapse_runs(docs)
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"),
        r["length"].alias("length"))))
    lines = F.transform(F.array_sort(F.transform("runs", lambda r: F.struct(r["start"], r["period"], r["length"]))),
                        lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("most.before")).alias("start"), "most.length",
        (-F.col("most.shorter")).alias("period"),
        F.expr("1000 * most.length div -most.shorter").alias("exponent_milli"),
        digest(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), "")).alias("runs_sha256"),
        digest(F.col("collapsed")).alias("collapsed_sha256"))

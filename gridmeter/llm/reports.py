"""Jobs over a data folder: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmeter.llm import (
    backoff_scores,
    id_blocks,
    language_filter,
    order_minhash,
    packing,
    piece_bpe,
    quality_rules,
    shingle_links,
    token_alignment,
    token_counts,
    trie_bpe,
    vector_links,
)
from gridmeter.session import run_location


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def encoded_and_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    decoded = trie_bpe.decode_ids(trie_bpe.encode_texts(_table(spark, data_dir, "documents")))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's ids in packed blocks and report them as read back."""
    place = run_location(spark, "id_blocks")
    id_blocks.write_id_blocks(_table(spark, data_dir, "documents"), place)
    return id_blocks.document_digests(spark, place)


def token_counts_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it overflows a 2048-token sequence."""
    return token_counts.token_counts(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences of 2048 tokens."""
    packed = packing.pack_documents(_table(spark, data_dir, "documents"), content=F.crc32("ids").alias("ids_crc32"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def edited_text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and of a half-rewritten copy, with their likeness."""
    found = order_minhash.edited_fingerprints(_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        order_minhash.fingerprint(F.col("signature")).alias("fingerprint"),
        order_minhash.fingerprint(F.col("edited_signature")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, at 85 % of shared shingles."""
    return shingle_links.near_duplicates(_table(spark, data_dir, "documents"), percent=85)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many vectors each vector is linked with at cosine 0.9, and its group."""
    return vector_links.near_vectors(_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of those with a known one."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    filters = language_filter.learn_filters(docs.where("not held_out"))
    return language_filter.identify(docs.select("doc_id", "held_out", "text"), filters).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _table(spark, data_dir, "documents")
    rules = quality_rules.learn_rules(docs, _table(spark, data_dir, "labels").where(~held_out))
    scored = rules.score(docs.select("doc_id", "text"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean log score of every document's words under the corpus's own word-pair model."""
    return backoff_scores.backoff_scores(_table(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' tokens line up in every document, and how usual those links are in the corpus."""
    aligned = token_alignment.align_tokens(_table(spark, data_dir, "documents"))
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    found = token_alignment.link_agreement(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def pieces_encoded_and_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's sentencepiece ids, begin and end included, and of the text they decode to."""
    decoded = piece_bpe.decode_pieces(piece_bpe.encode_pieces(_table(spark, data_dir, "documents")))
    return decoded.select(
        F.col("doc_id").cast("long"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

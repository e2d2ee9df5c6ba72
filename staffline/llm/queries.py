"""Corpus operators applied to the whole tables of a data folder, with production settings.

Each function takes (spark, data folder) and returns one row per document, page
or search result. Removed and kept texts are returned as counts and digests, so
that results stay small and can be compared between runs.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm import (
    byte_tokens,
    decontaminate,
    jaccard_join,
    language_id,
    line_dedup,
    merkle,
    packing,
    phrase_dedup,
    prefix_tree,
    suffix_dedup,
    vector_search,
    warc,
)
from staffline.session import new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words and benchmark items that each document shares with the benchmark in 13-word passages."""
    found = decontaminate.find_contamination(spark, _table(spark, folder, "documents"),
                                             _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        decontaminate.is_contaminated().alias("contaminated"))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Store every page in WARC archives, make them readable by record, and read them back."""
    pages = _table(spark, folder, "pages")
    run = new_work_dir(spark, "archives")
    warc.write_archives(spark, pages, f"{run}/whole")
    index = warc.normalise_archives(spark, f"{run}/whole", f"{run}/split")
    id_type = pages.schema["page_id"].dataType
    return warc.read_records(index).select(
        warc.page_name("record_id").cast(id_type).alias("page_id"),
        F.coalesce(F.octet_length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"), "record_type",
        warc.page_name("refers_to").cast(id_type).alias("refers_to"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return vector_search.top_k(spark, _table(spark, folder, "embeddings"), F.col("id") % 50 == 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents, by a checksum of their id, is never learned from."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.fit(spark, documents.where(~held_out))
    return language_id.predict(spark, model, documents, [F.col("doc_id"), held_out.alias("held_out")])


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens; one row per piece, with a checksum of its ids."""
    pieces = packing.pack(spark, _table(spark, folder, "documents"), packing.word_tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that share nine tenths of their three-word shingles."""
    return jaccard_join.group_similar(spark, _table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from every document the lines that are like an earlier line of the corpus."""
    found = line_dedup.drop_repeated_lines(spark, _table(spark, folder, "documents"))
    return found.select("document.doc_id", "n_lines", "n_removed",
                        F.sha2(F.coalesce("document.text", F.lit("")), 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from every document the passages of 50 words or more that an earlier document has."""
    found = phrase_dedup.drop_repeated_passages(spark, _table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every string of 200 bytes or more that occurs more than once in the documents."""
    found = suffix_dedup.drop_repeated_strings(spark, _table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Hash all documents into one root per source and one for all, and check every document's proof.

    One document in five, by a checksum of its id, is checked with its capital letters
    changed, which its proof must reveal unless it has none.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0,
                     merkle.row_hash([*(F.col(c) for c in columns[:-1]), lowered]))
    found = merkle.build_manifest(spark, _table(spark, folder, "documents"), columns, "source", "doc_id",
                                  {"changed": changed})
    folded = found.withColumn("folded_root", merkle.fold(F.coalesce("changed", "leaf"), F.col("path")))
    return folded.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle.proof_text(F.col("path")), 256)
                         .alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Every beginning that conversations share, after giving each the opening turns of its block of a hundred.

    Conversations of a block begin with up to five turns of the block's first one,
    as dialogues branched from a common start do.
    """
    own = prefix_tree.turn_sequences(_table(spark, folder, "conversations"))
    block = F.col("conv_id") - F.col("conv_id") % 100
    openings = own.where(F.col("conv_id") == block).select(
        F.col("conv_id").alias("block"), prefix_tree.first_turns(F.col("turns"), 5).alias("opening"))
    shared = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 6
    rebuilt = own.join(openings, block == F.col("block"), "left").select("conv_id", F.concat(
        F.coalesce(prefix_tree.first_turns(F.col("opening"), shared), F.lit(b"")),
        prefix_tree.later_turns(F.col("turns"), shared)).alias("turns"))
    return prefix_tree.prefix_tree(spark, rebuilt).drop("last_turn")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with the byte-level vocabulary and decode them again; returns counts and digests."""
    vocabulary = byte_tokens.byte_tokenizer_file()
    encoded = byte_tokens.encode(spark, _table(spark, folder, "documents"), vocabulary)
    return byte_tokens.decode(spark, encoded, vocabulary).select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

"""The corpus operators applied to a folder of tables, each ``query(spark, source_dir) -> DataFrame``.

The folder holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as
``<name>.parquet``.  Tokenizer files come from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskline.llm import (embedding_index, language, licences, mixing, packing, pseudonyms, quality_classifier,
                          quality_rules, simhash, token_files, warc, whitening)
from caskline.session import new_work_dir
from caskline.sources.tables import read_table

SEQUENCE_TOKENS = 2048

# Licence notices that every corpus report counts.
LICENCE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret of the pseudonyms, from ``spark.caskline.pseudonymKey``; a new random one where that is unset."""
    return spark.conf.get("spark.caskline.pseudonymKey", None) or secrets.token_hex(16)


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages as web archives, read them back, and report each record's payload."""
    archives = warc.write_archives(read_table(spark, source_dir, "pages"), new_work_dir(spark, "archives"))
    chunks = warc.read_chunks(archives)
    return chunks.where("is_last").select(
        "page_id", F.col("bytes_so_far").alias("payload_bytes"), F.col("digest_so_far").alias("payload_digest"),
        "record_type", "refers_to")


def judge_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of every document and whether the learned quality rules keep it."""
    judged = quality_rules.judge_documents(read_table(spark, source_dir, "documents"),
                                           read_table(spark, source_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in gapless training sequences of at most 2048 tokens."""
    pieces = packing.token_pieces(read_table(spark, source_dir, "documents"),
                                  tokenizer_file("byte_bpe_50k.json"), SEQUENCE_TOKENS, with_ids=False)
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def held_out() -> Column:
    """One document in five, by the checksum of its id, is kept from every training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learned quality score of every document; 0.3 and more counts as good."""
    docs = read_table(spark, source_dir, "documents")
    model = quality_classifier.train_from(docs, read_table(spark, source_dir, "labels"), ~held_out())
    return quality_classifier.score_documents(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, source_dir, "documents")
    found = language.identify(docs, language.train_from(docs, ~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def link_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links, group and survivor flag of every embedding at a cosine of 0.9."""
    groups = embedding_index.near_duplicates(read_table(spark, source_dir, "embeddings"), threshold=0.9)
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def compress_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as Huffman-coded token files and describe what is read back from them."""
    files = token_files.write_token_files(read_table(spark, source_dir, "documents"), new_work_dir(spark, "tokens"),
                                          tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, source_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def pseudonymize_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with personal data replaced by format-preserving pseudonyms."""
    return pseudonyms.pseudonymize_documents(read_table(spark, source_dir, "documents"), pseudonym_key(spark))


def mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of 150% of the corpus takes, sources weighted 5, 2, 1 in turn."""
    mixed = mixing.mix_sources(read_table(spark, source_dir, "documents"), weights=(5, 2, 1), share=1.5, max_copies=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def whiten_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 16 leading whitened components of every embedding, one row per component."""
    white = whitening.whiten(read_table(spark, source_dir, "embeddings"), "vec_id", "embedding", components=16)
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    return white.select("vec_id", "n", "deviation", "identity_error", parts).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")


def scan_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices and tags in every document."""
    found = licences.scan_licences(read_table(spark, source_dir, "documents"), LICENCE_PHRASES)
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word",
                        F.concat_ws(",", "base_labels").alias("base_labels"), F.concat_ws(",", "labels").alias("labels"), "score")

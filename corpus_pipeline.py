"""From raw documents to packed training sequences, stage by stage.

``run(spark, sf_dir)`` filters by quality rules, keeps one document per
near-duplicate group, replaces personal data, mixes the sources to their
target weights and packs the result.  Every stage writes Parquet under the
shared checkpoint folder, and the next one reads it from there, so a lost
executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskline.llm import mixing, packing, pseudonyms, quality_rules, simhash
from caskline.llm.decisions import keep_documents, repeat_documents
from caskline.llm.queries import SEQUENCE_TOKENS, pseudonym_key, tokenizer_file
from caskline.session import new_work_dir
from caskline.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rule and the rules learned from the labelled ones."""
    judged = quality_rules.judge_documents(docs, read_table(spark, sf_dir, "labels"))
    return keep_documents(docs, judged, F.col("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest ``doc_id`` of every group of similar fingerprints."""
    groups = simhash.near_duplicates(docs, shingle_words=4, max_bits=4)
    return keep_documents(docs, groups, F.col("doc_id") == F.col("component_id"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms in place of personal data."""
    return pseudonyms.pseudonymize_documents(docs, pseudonym_key(spark))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it: not at all, once or twice."""
    return repeat_documents(docs, mixing.mix_sources(docs, weights=(5, 2, 1), share=1.5, max_copies=2.0))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every piece of every document and their place in sequences of at most 2048 tokens."""
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), SEQUENCE_TOKENS)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""The operators applied to whole tables: each takes ``(spark, folder)``, a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biasfit.llm import alignment, language, licenses, line_dedup, minhash, mixing, packing, quality, repeats, simhash, topk, warc
from biasfit.workspace import read_table, scratch_path

TOKENS_PER_SEQUENCE = 2048


def tokenizer_path() -> str:
    """The tokenizer of the training run, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in as few training sequences of 2048 tokens as possible."""
    return packing.pack(read_table(spark, folder, "documents"), tokenizer_path(), TOKENS_PER_SEQUENCE)


def dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without lines that repeat earlier ones, exactly or up to a few edits."""
    return line_dedup.remove_repeated_lines(read_table(spark, folder, "documents"))


def dedup_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 100-byte strings found earlier in the collection."""
    return repeats.remove_repeats(read_table(spark, folder, "documents"), length=100).drop("kept")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to a web archive, reads it back and lists its records."""
    path = scratch_path(spark, "archive")
    warc.write_archive(read_table(spark, folder, "pages"), path)
    return warc.read_index(spark, path)


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in each document."""
    return licenses.scan(read_table(spark, folder, "documents"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """A mixture as large as the collection, with equal weights for domains, languages and sources."""
    chosen = mixing.mix(read_table(spark, folder, "documents"))
    return chosen.select(F.col("row")["doc_id"].alias("doc_id"), *mixing.LEVELS, "tokens", "epoch")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict for each document."""
    return quality.judge(read_table(spark, folder, "documents"))


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, kept from learning."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the labels of four fifths of them."""
    docs = read_table(spark, folder, "documents")
    profiles = language.learn_profiles(docs, ~held_out(F.col("doc_id")))
    return language.identify(docs, profiles).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), words_per_shingle=3, radius=2)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors most similar to each query; every fiftieth vector is one."""
    return topk.search(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def tokenizer_file(name: str) -> bytes:
    """A file of the folder that TOKENIZER_DIR names, read once on the driver."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer correspond in each document."""
    byte_level, pieces = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return alignment.align(read_table(spark, folder, "documents"), byte_level.decode(), pieces)


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their runs of four words."""
    return minhash.similar_documents(read_table(spark, folder, "documents"), words_per_shingle=4, percent=80)

"""The corpus operators applied to whole stored tables: functions of (spark, folder of tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import (compression_quality, exact_copies, fill_in_middle, lattice_lm, line_templates, near_copies,
                            rule_ledger, section_tokens, source_mixing, token_files, vector_search, word_bpe)
from tallyhouse.llm.vocabulary import tokenizer_file
from tallyhouse.session import new_work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def mixed_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes of every document."""
    return source_mixing.document_shares(_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score from compression, learnt from the labelled documents."""
    return compression_quality.document_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def line_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the document."""
    return section_tokens.section_token_counts(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count, digest of its ids and digest of the text decoded from them."""
    return word_bpe.token_digests(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of equal texts and whether it is the one that stays."""
    return exact_copies.exact_copies(_table(spark, tables_dir, "documents"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies and whether it is the one that stays."""
    return near_copies.near_copies(_table(spark, tables_dir, "documents"))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenise all documents into files of directly addressable ids; describe what the files hold."""
    return token_files.token_file_digests(_table(spark, tables_dir, "documents"), new_work_dir(spark, "token-files"),
                                          tokenizer_file("word_bpe_49k.json"), end_id=2)


def likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability under word counts and under the subword lattice model."""
    return lattice_lm.document_likelihoods(_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measures, failed rules and verdict."""
    return rule_ledger.document_verdicts(_table(spark, tables_dir, "documents"))


def rearranged_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's form, cuts and digests as a text with its middle moved to the end."""
    return fill_in_middle.rearranged_digests(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, among all of them."""
    return vector_search.every_hundredth(_table(spark, tables_dir, "embeddings"))

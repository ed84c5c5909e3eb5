"""From raw documents to a tokenised training mix, in stages that each read what the last has written.

Documents of low quality go, lines that recur across documents are cut out, one document of each
group of near copies stays, sources are mixed to their weights, and what is left is tokenised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import compression_quality, line_templates, near_copies, source_mixing, word_bpe
from tallyhouse.llm.vocabulary import tokenizer_file
from tallyhouse.session import new_work_dir

LEAST_QUALITY = 0.3


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose quality score is 0.3 or more, learnt from the table of labels."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    scored = compression_quality.score(docs, compression_quality.fit(docs, labels, "quality"))
    return scored.where(F.col(compression_quality.SCORE) >= LEAST_QUALITY).select(*docs.columns)


def cut_recurring_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines whose template recurs across documents; `n_chars` follows."""
    return line_templates.drop_recurring_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id."""
    kept = near_copies.near_copies(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: sources in equal parts, none more than three times."""
    return source_mixing.mix(docs, lambda sources: [1.0] * len(sources))[0]


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with the ids of their whole texts."""
    return word_bpe.encode(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_texts),
    ("recurring lines", cut_recurring_lines),
    ("near copies", keep_one_of_near_copies),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents; each stage's result is stored and read again."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

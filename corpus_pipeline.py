"""Corpus preprocessing pipeline: two quality filters, deduplication, decontamination and tokenization.

Each stage takes the previous stage's output and the table directory. All stages but the last only filter rows and
preserve the input schema. The quality models are trained on the labelled documents in that directory, because a
filtered input has lost most of its negative examples. The first stage drops null and empty texts, the third
deduplicates identical rows, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.cluster import materialize
from flagfall.llm import pieces
from flagfall.llm.decontamination import drop_contaminated
from flagfall.llm.inputs import PIECE_MODEL, read_table, tokenizer_file
from flagfall.llm.quality_classifier import train_classifier, with_quality_scores
from flagfall.llm.quality_rules import apply_rules, learn_rules
from flagfall.llm.simhash import drop_near_duplicates
from flagfall.llm.text import assign_fold


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, are repetitive or fail a learned rule."""
    rules = learn_rules(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return apply_rules(_wrap_in_struct(docs), rules).filter("kept").select("document.*")


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the boosted-tree classifier scores below 0.7."""
    labels = read_table(spark, sf_dir, "labels").filter(assign_fold("doc_id", 4) != 2)
    model = train_classifier(read_table(spark, sf_dir, "documents"), labels)
    return (
        with_quality_scores(_wrap_in_struct(docs), model)
        .filter("predicted = 1")
        .select("document.*")
    )


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates with SimHash, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def sentencepiece_encoding(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Add each document's SentencePiece token ids and a flag for whether they round-trip to the original text."""
    return pieces.encode(docs, pieces.PieceModel.load(tokenizer_file(PIECE_MODEL)))


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("sentencepiece_encoding", sentencepiece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`. Each result is written to shared storage as Parquet and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct so that columns added by an operator cannot overwrite the input columns."""
    return docs.select("text", F.struct("*").alias("document"))

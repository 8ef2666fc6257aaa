"""Queries that run each corpus operator with its production settings on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.llm import language_model, pieces
from flagfall.llm.decontamination import find_leaks
from flagfall.llm.extraction import extract_main_text
from flagfall.llm.inputs import (
    PIECE_MODEL,
    SUBWORD_RANKS,
    WORD_TOKENIZER,
    read_table,
    tokenizer_file,
)
from flagfall.llm.quality_classifier import train_classifier, with_quality_scores
from flagfall.llm.quality_rules import apply_rules, learn_rules
from flagfall.llm.sharding import assign_shards
from flagfall.llm.simhash import near_duplicate_groups
from flagfall.llm.statistics import COUNTS
from flagfall.llm.text import assign_fold, null_to_empty
from flagfall.llm.token_counts import MergeRules, with_token_counts
from flagfall.llm.url_filter import classify_urls, train_url_model
from flagfall.llm.urls import ALLOW, BLOCK, UrlRule, with_rule_verdicts

N_SHARDS = 24
CONTEXT_TOKENS = 2048

URL_POLICY = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all document passages that match a benchmark item. Uncontaminated documents produce no rows."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "boilerplate_chars",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its near-duplicate group (Hamming distance <= 3)."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece IDs and whether they decode back to the original text."""
    model = pieces.PieceModel.load(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    encoded = pieces.encode(read_table(spark, data_dir, "documents"), model)
    return encoded.select(
        "doc_id",
        "piece_ids",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        "round_trip",
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of 24 shards of roughly equal byte size.

    Adding a shard rebalances all size-balanced shards, so there is no stability guarantee and `grown_shard` is null.
    """
    assignments = assign_shards(read_table(spark, data_dir, "documents"), N_SHARDS)
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base thresholds and the learned rules."""
    docs = read_table(spark, data_dir, "documents")
    evaluated = apply_rules(
        docs, learn_rules(docs, read_table(spark, data_dir, "labels"))
    )
    return evaluated.select("doc_id", *COUNTS, "base_failed", "kept", "rejected_by")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with boosted trees, holding out 25% of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 4) == 2
    forest = train_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return with_quality_scores(docs, forest).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under language models trained with 10% of the documents held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 10) == 0
    subwords = language_model.SubwordVocabulary(
        tokenizer_file(SUBWORD_RANKS, tokenizer_dir)
    )
    model = language_model.init_model(docs.filter(~held_out), subwords)
    encoded = language_model.encode_documents(docs, model)
    model = language_model.train(model, encoded.filter(~held_out))
    train_tokens = F.lit(model.counts.n_tokens).cast("long").alias("train_tokens")
    return language_model.score(model, encoded).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the URL policy, falling back to a model trained on the URLs that the policy matches."""
    pages = read_table(spark, data_dir, "pages")
    classified = classify_urls(
        pages, URL_POLICY, train_url_model(with_rule_verdicts(pages, URL_POLICY))
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the 2,048-token context window."""
    rules = MergeRules.load(tokenizer_file(WORD_TOKENIZER, tokenizer_dir))
    return with_token_counts(read_table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        F.octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )

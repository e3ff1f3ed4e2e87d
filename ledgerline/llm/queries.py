"""Corpus jobs over the tables of a folder, each taking ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm import bpe, code_search, html_wrappers, line_dedup, mixing, ngram_join, packing, quality_classifier, quality_rules, toxicity
from ledgerline.session import prepare_session

TOXIC_FROM = 0.7
GOOD_FROM = 0.5


#: Rows that Spark hands to Python at once. Whole texts are long, and a worker holds several copies of a batch.
ROWS_TO_PYTHON = 2000


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    prepare_session(spark).conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_TO_PYTHON)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out() -> Column:
    """Documents whose labels are kept for evaluation: a third, chosen by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_labels(labels: DataFrame, column: str) -> DataFrame:
    """``(id, label)`` of the documents that are not held out."""
    return labels.where(~held_out()).select(F.col("doc_id").alias("id"), F.col(column).alias("label"))


def _classified(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by at least 85% of their four-word shingles, with the class each belongs to."""
    return ngram_join.similarity_classes(read(spark, folder, "documents"), ngram_join.Similarity(words=4, percent=85))


def tokenizer_rules() -> str:
    """The content of the tokenizer file, from the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every tokenised document lies in sequences of 2048 tokens."""
    pieces = packing.token_pieces(read(spark, folder, "documents"), tokenizer_rules())
    return packing.pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))


def source_weights(sizes: DataFrame) -> DataFrame:
    """Weights 3, 1, 2, repeating over the sources in code point order, null last. One row per source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, (3.0, 1.0, 2.0))), (place % 3 + 1).cast("int")))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    mixture = mixing.mix(read(spark, folder, "documents"), source_weights, total_ratio=1.5, max_epochs=2.0)
    return mixture.select("doc_id", "size", "source_size", "target", "taken")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learned from labelled ones."""
    labels = training_labels(read(spark, folder, "labels"), "quality")
    return _classified(quality_classifier.score(read(spark, folder, "documents"), labels), GOOD_FROM)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass fixed rules and learned cutoffs, with the counts behind the verdict."""
    labels = training_labels(read(spark, folder, "labels"), "quality").select(F.col("id").alias("doc_id"), (F.col("label") == 1).alias("good"))
    judged = quality_rules.judge(read(spark, folder, "documents"), labels)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, by its nearest labelled examples."""
    labels = training_labels(read(spark, folder, "labels"), "toxic")
    return _classified(toxicity.score(read(spark, folder, "documents"), labels), TOXIC_FROM)


def site_deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that repeat across sites."""
    return line_dedup.drop_repeated_lines(read(spark, folder, "documents"))


def nearest_binary_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors, by sign codes, to every vector whose id is a multiple of 100."""
    codes = read(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), code_search.sign_code(F.col("embedding")).alias("code"))
    found = code_search.nearest_codes(codes, codes.where("id % 100 = 0"), k=10)
    return found.withColumnRenamed("id", "vec_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = html_wrappers.main_text(read(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens every document has, with digests of its ids and of the text they decode to."""
    rules = tokenizer_rules()
    decoded = bpe.decode_ids(bpe.encode_texts(read(spark, folder, "documents"), rules), rules)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )

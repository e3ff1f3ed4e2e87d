"""From raw documents to packed training sequences.

Toxic documents go first, then lines that repeat across sites, then all but one document of
each group of near duplicates. What is left is mixed so that small sources are repeated up to
twice, and tokenised into packed sequences. Each stage is written to the session's shared
folder and read back, so a lost executor never costs more than the running stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm import line_dedup, mixing, ngram_join, packing, toxicity
from ledgerline.llm.queries import read
from ledgerline.session import fresh_location

#: How strongly small sources are repeated: 0 not at all, 1 up to the size of the largest.
EVENING = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    labels = read(spark, folder, "labels").select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    return toxicity.drop_toxic(docs, labels)


def drop_site_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents left without any text go as well."""
    cleaned = line_dedup.drop_repeated_lines(docs).where("removed_lines = 0 or trim(text) <> ''")
    n_chars = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars.cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return ngram_join.keep_one_of_each(docs, ngram_join.Similarity(words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document stays; documents of sources smaller than the largest repeat, at most twice."""
    def weigh(sizes: DataFrame) -> DataFrame:
        largest = F.max("source_size").over(Window.partitionBy())
        repeats = F.least(F.lit(2.0), F.pow(largest / F.greatest("source_size", F.lit(1)), F.lit(EVENING)))
        return sizes.withColumn("weight", F.col("source_size") * repeats)

    mixture = mixing.mix(docs, weigh, total_ratio=None, max_epochs=2.0, keep_rows=True)
    return mixing.mixed_documents(mixture).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = packing.token_pieces(docs, file.read())
    return packing.pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_site_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each chosen document lies in the packed sequences."""
    place = fresh_location(spark, "corpus")
    docs = read(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs

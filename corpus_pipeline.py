"""Turn raw documents into a training mix, one written and reread stage after another.

Each stage takes (spark, documents, folder of the raw tables) and returns the documents that go on;
the last one returns the plan of the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import decontamination, mixing, near_duplicates, secrets, toxicity
from starforge.llm.corpus import read_corpus_table
from starforge.session import fresh_subfolder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Learns from the labelled texts of the raw documents, then keeps what scores below the threshold."""
    labelled = toxicity.labelled_sample(read_corpus_table(spark, folder, "documents"), read_corpus_table(spark, folder, "labels"))
    whole = docs.select(F.struct("*").alias("doc"), "text")  # so that no column of the documents is replaced by a score
    return toxicity.score_toxicity(whole, toxicity.learn_lexicon(labelled)).where("predicted = 0").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, read_corpus_table(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return secrets.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.draw_mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents, each written below the shared folder and read again."""
    docs = read_corpus_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        written = fresh_subfolder(spark, f"corpus-stage-{number}")
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs

"""Reading the corpus tables and cutting lineage, shared by the corpus operators."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import CHECKPOINT_CONF, shared_folder

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    The result no longer depends on its inputs, so it survives lost executors and several
    later steps can read it. Only a session on one machine may lack the folder's setting;
    it then gets a temporary one.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        named = df.sparkSession.conf.get(CHECKPOINT_CONF, None)
        if named is None and context.master.startswith("local["):
            context.setCheckpointDir(tempfile.mkdtemp(prefix="starforge-checkpoints-"))
        else:
            context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()

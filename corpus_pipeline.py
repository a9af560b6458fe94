"""From raw documents to a tokenised training mix.

Each stage takes a session, the documents that the stage before it kept and the folder of tables,
and returns a DataFrame. All but the last return the columns of ``documents``. ``run`` writes every
stage's result to the shared folder and reads it again, so a lost executor never repeats more than
one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import bpe, line_dedup, mixing, near_dedup, toxicity
from headway.session import new_run_dir
from headway.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents whose toxicity is 0.5 or more."""
    model = toxicity.fit_toxicity(docs, read_table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, model).where("toxicity < 0.5").select(*docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that ten or more documents share out of all of them; every document stays."""
    cleaned = line_dedup.drop_common_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: 80 percent of their 5-word windows in common."""
    return near_dedup.drop_near_copies(docs, width=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources up to their target weight and put all in mixed order."""
    mixed = mixing.mix_sources(docs)
    return mixed.orderBy("mix_epoch", "mix_order", "doc_id").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with their number and the hash of the text they decode to."""
    coded = bpe.encode_texts(docs)
    return coded.select(
        "doc_id", "source", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_common_lines),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    out = new_run_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs

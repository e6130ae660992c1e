"""Turn raw documents into an ordered training corpus.

Toxic documents, all but one of near copies, and documents with benchmark
items go; personal data becomes pseudonyms; the rest is put in training order.
Each stage takes a session, the documents that the stage before kept and the
folder of the other tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontamination, mixing, pseudonyms, simhash, toxicity
from starmart.llm.queries import CURRICULUM, pseudonym_key, table
from starmart.session import new_run_dir
from starmart.sources.sink import delete_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, table(spark, folder, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.drop_near_copies(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, table(spark, folder, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return (pseudonyms.with_pseudonyms(docs, pseudonym_key(spark))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order; a repeated document has several rows."""
    plan = mixing.plan_mix(docs, mixing.cyclic_schedules(docs, CURRICULUM))
    return mixing.in_training_order(docs, plan)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, each one's result
    stored before the next reads it.  What a stage stored is deleted as soon
    as the next one has stored its own."""
    docs, last = table(spark, folder, "documents"), None
    for name, stage in STAGES[:-1]:
        path = new_run_dir(spark, name.replace(" ", "-"))
        kept = stage(spark, docs, folder)
        kept.write.parquet(path)
        docs = spark.read.schema(kept.schema).parquet(path)
        if last:
            delete_path(spark, last)
        last = path
    return STAGES[-1][1](spark, docs, folder)

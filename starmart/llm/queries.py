"""Each operator applied to the tables of one folder, with its usual settings.

Every function takes a session and the folder that holds ``<table>.parquet``
and returns a lazy DataFrame over the whole table.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources.reader import source_path
from . import archives, decontamination, extraction, filter_audit, interleaving, mixing, passages, periodicity
from . import pseudonyms, simhash

#: Weights of successive sources at the start and the end of training.  The
#: first kind (5 on average) leads early, the others (2 and 1) gain later.
CURRICULUM = [(6.0, 4.0), (1.0, 3.0), (0.5, 1.5)]

#: Session setting that holds the secret of the pseudonyms.
KEY_SETTING = "spark.starmart.pseudonymKey"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(source_path(folder, name))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret of the pseudonyms.  A session without one gets a random
    secret, so that nobody can undo them; equal values then have equal
    pseudonyms within the session only."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(KEY_SETTING, key)
    return key


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, and its length."""
    texts = extraction.extract_main_text(table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all web pages under the shared folder and read them back."""
    files = archives.write_archives(table(spark, folder, "pages"), new_run_dir(spark, "archives"))
    return archives.read_archives(files, with_payload=False).drop("payload")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with score and overlaps."""
    return decontamination.find_contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms."""
    return pseudonyms.with_pseudonyms(table(spark, folder, "documents"), pseudonym_key(spark))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words or more
    that an earlier document has."""
    return passages.remove_repeated_passages(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.simhash_components(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a weighted mix of sources takes, in the
    order of first use."""
    docs = table(spark, folder, "documents")
    plan = mixing.plan_mix(docs, mixing.cyclic_schedules(docs, CURRICULUM))
    return (plan.select("doc_id", "size", "source_size", "target", "taken", "source",
                        F.try_element_at("moments", F.lit(1)).alias("first_moment"))
            .orderBy(F.col("first_moment").asc_nulls_last(), "doc_id"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, with its size in a shard file."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = interleaving.interleave(docs, shards=8, key=("doc_id", "size", "text_crc32"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "source")


def run_summaries(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the longest of them (of equals the
    first, with the shortest period), and digests of all runs and of the text
    without them."""
    found = periodicity.collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return (found.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
                    F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
                    F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each quality filter removes, per source and in every order of filters."""
    sets = filter_audit.failure_sets(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return filter_audit.audit_orders(sets)

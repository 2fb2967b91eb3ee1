"""Turn raw documents into token ids for training.

Each stage takes (spark, documents, folder of tables) and works on everything the stage before it kept.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civload.llm import decontamination, language, pseudonyms, shingle_join, tokens
from civload.session import new_work_dir
from civload.sources.tables import read_table, write_snapshot

# Languages to train on, as the labels name them; None takes every language that has labelled texts.
WANTED_LANGUAGES: list[str] | None = None


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are null, empty or free of letters, or in a language that is not wanted; name the
    language of those without a label."""
    return language.keep_identified(docs, WANTED_LANGUAGES)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first of each class of documents that share 80 % of their five-word shingles."""
    return shingle_join.keep_one_of_each(docs)


def drop_test_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item, also an edited one."""
    return decontamination.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def replace_personal_values(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal values by pseudonyms; a date may change its length, so characters are recounted."""
    return pseudonyms.pseudonymise(docs, pseudonyms.EXAMPLE_KEY).withColumn("n_chars", F.length("text").cast("bigint"))


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document."""
    bpe = tokens.ByteBpe(spark, tokens.default_rank_file())
    return docs.select("doc_id", "lang", "source", bpe.encode("text").alias("ids")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_test_passages),
    ("personal_values", replace_personal_values),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read back before the next stage."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = write_snapshot(stage(spark, docs, root), new_work_dir(spark, f"corpus/{name}"))
    return docs

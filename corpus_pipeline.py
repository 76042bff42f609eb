"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, sf_dir) and works on all documents that its
predecessor kept. Each result is written as Parquet and read again, so a lost
executor costs one stage at most. All stages but the last return the columns
of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.cross_parsing import UNDETERMINED, identify_languages, learn_languages
from orderlens.llm.jaccard import near_copy_groups
from orderlens.llm.naive_bayes_svm import learn_quality, score_quality
from orderlens.llm.packing import pack_documents
from orderlens.llm.secrets import find_secrets, masked
from orderlens.session import work_dir

# Letters of a learned language take about 3 bits a UTF-8 byte, a few words up to 5; bytes of foreign letters take 15 each.
MOST_BITS_PER_BYTE = 6.0
# In shorter texts a name, a number or an unseen word can cost as much as a foreign language.
LEAST_BYTES_TO_REJECT = 64


def _whole_rows(docs: DataFrame) -> DataFrame:
    """The text beside its whole row, so that no column of ``docs`` clashes with one that a stage adds."""
    return docs.select("text", F.struct("*").alias("row"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier, trained on the labelled ones, finds to be of low quality.

    Null and empty texts are judged as empty ones, repeated rows each.
    """
    model = learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(_whole_rows(docs), model).where("predicted = 1").select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and those written in none of the languages that the corpus names.

    Texts too short to tell stay.
    """
    found = identify_languages(_whole_rows(docs), learn_languages(docs))
    foreign = (F.col("bits_per_byte") > MOST_BITS_PER_BYTE) & (F.col("letter_bytes") >= LEAST_BYTES_TO_REJECT)
    return found.where((F.col("lang_pred") != UNDETERMINED) & ~foreign).select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies, and one of equal rows.

    Documents without a doc_id take part too, as if they came after all others,
    and so do further texts under a doc_id that several texts share.
    """
    rows = _whole_rows(docs).withColumn("text_key", F.xxhash64("text"))
    shared = rows.groupBy("row.doc_id").agg(F.min("text_key").alias("first_key"), F.max("text_key").alias("last_key"))
    path = f"{work_dir(spark, 'near_copies')}/shared_ids"
    shared.where("doc_id is not null and first_key != last_key").select("doc_id", "first_key").write.parquet(path)
    # Written, so that Spark knows how few these are before it plans to shuffle all texts.
    shared = spark.read.schema("doc_id long, first_key long").parquet(path)
    rows = rows.withColumn("doc_id", F.col("row.doc_id")).join(shared, "doc_id", "left")
    # A text without an id of its own goes by its hash, above any other id.
    own = F.col("doc_id").isNotNull() & (F.col("first_key").isNull() | (F.col("first_key") == F.col("text_key")))
    by_text = F.shiftrightunsigned(F.xxhash64("doc_id", "text_key"), 2) + F.lit(1 << 62)
    rows = rows.select("text", "row", "text_key", F.when(own, F.col("doc_id")).otherwise(by_text).alias("doc_id"))
    first = near_copy_groups(rows).where("doc_id = component_id").select("doc_id").distinct()
    return rows.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text_key"]).select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and other credentials in the texts; n_chars follows. Null texts stay null."""
    found = find_secrets(_whole_rows(docs).withColumn("doc_id", F.col("row.doc_id")), keep=("row",))
    clean = found.select("row", masked(F.col("row.text"), F.col("spans")).alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return clean.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens.

    A null text is an empty document, which is one end mark; repeated rows are packed each.
    """
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the packed pieces with their tokens."""
    folder = work_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

"""From raw documents to packed training sequences, in four stages.

Low-quality texts go first, then texts in no known language, then all but one
of each group of near copies; what is left is packed into sequences.  Each stage
is written as Parquet and read again as the next one's input, so a run can be
inspected, and lost executors repeat one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmeter.llm.language_filter import UNKNOWN, identify, learn_filters
from gridmeter.llm.packing import pack_documents
from gridmeter.llm.quality_rules import learn_rules
from gridmeter.llm.shingle_links import near_duplicates
from gridmeter.session import run_location

#: Documents scored below this go.
LEAST_QUALITY = 0.3
#: Share of a text's n-grams that its language must know, relative to what texts of that language reach.
LEAST_LANGUAGE = 0.15


def good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules, learnt from the ``labels`` table, don't reject."""
    rules = learn_rules(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return rules.score(docs, score_col="text_quality").where(F.col("text_quality") >= LEAST_QUALITY).select(docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the corpus's own marks teach; missing marks are filled in."""
    found = identify(docs, learn_filters(docs), lang_col="text_lang", score_col="text_lang_share")
    found = found.where((F.col("text_lang") != UNKNOWN) & (F.col("text_lang_share") >= LEAST_LANGUAGE))
    return found.withColumn("lang", F.coalesce("lang", "text_lang")).select(docs.columns)


def single_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near copies, the one with the smallest id.

    Rows are told apart by a stored key of their own, so ids may repeat or be
    null: repeated rows are copies, other texts with the same id are not.
    """
    place = run_location(spark, "single_copies")
    docs.withColumn("row_key", F.monotonically_increasing_id()).write.parquet(f"{place}/rows")
    rows = spark.read.parquet(f"{place}/rows")
    groups = near_duplicates(rows, id_col="row_key").select(F.col("doc_id").alias("row_key"), "component_id")
    rank = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "row_key")
    first = groups.join(rows.select("row_key", rank.alias("rank")), "row_key").groupBy("component_id").agg(F.min("rank").alias("rank"))
    return rows.join(first.select("rank.row_key"), "row_key", "left_semi").select(docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of the documents in sequences of 2048 tokens."""
    return pack_documents(docs, content=F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("quality classifier", good_texts),
    ("language ID", known_languages),
    ("MinHash near-dedup", single_copies),
    ("best-fit packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir`` and return the last one's rows."""
    place = run_location(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs

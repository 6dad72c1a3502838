"""From raw documents to shuffled token records: the stages of a training corpus.

Each stage takes the session, the documents that its predecessor kept and the folder of the
source tables. All but the last return documents with the same columns. Null and empty
texts pass through every stage that has nothing against them.
"""

from __future__ import annotations

import os
from pathlib import PurePosixPath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.near_duplicates import near_duplicate_classes
from crease.llm.positional_index import benchmark_overlap
from crease.llm.quality_classifier import score_quality, train_quality_model, training_rows
from crease.llm.source_mixing import mix_sources
from crease.llm.token_records import read_records, token_summary, write_records
from crease.session import work_dir
from crease.sources.tables import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier finds likelier good than not."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = train_quality_model(docs, training_rows(labels))
    return score_quality(docs, model, score_column="__score").filter("__score >= 0.5").select(*docs.columns)


def with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a key for each row; ids can be missing or repeat.

    The key follows from the row's file and its place there, which stay the same when a task runs
    again. Documents that don't come straight from files are stored first.
    """
    place = ("_metadata.file_path", "_metadata.row_index")
    try:
        return docs.withColumn("__row", F.xxhash64(*place))
    except AnalysisException:
        return stored(docs, "corpus-rows").withColumn("__row", F.xxhash64(*place))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near-duplicates; one without an id only if no other has one."""
    rows = with_row_keys(spark, docs)
    classes = near_duplicate_classes(rows, id_column="__row").select("__row", "class_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "__row")
    kept = rows.select("__row", "doc_id").join(classes, "__row").groupBy("class_id").agg(F.min_by("__row", order).alias("__row"))
    return rows.join(kept, "__row", "left_semi").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    rows = with_row_keys(spark, docs)
    found = benchmark_overlap(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_column="__row")
    return rows.join(found.filter("n_hit > 0"), "__row", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out to bring the sources to their target weights, shuffled."""
    return mix_sources(docs).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token records in the shuffled order, and what reading them back gives for each."""
    path = work_dir(spark, "corpus-tokens")
    tokenizer = str(PurePosixPath(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
    index = write_records(docs, path, tokenizer, words_apart=True, ordered=False)
    return token_summary(read_records(index, path))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix),
    ("token records", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = work_dir(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

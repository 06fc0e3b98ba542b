"""From raw documents to token ids for training, in five stages.

Each stage is a function of (spark, docs, data_dir). Its result is written as Parquet and read again as
the next stage's ``docs``. All but the last return the columns of ``documents``, so stages can be left
out or run on their own.

    python -c "from shoplens.session import build_session; import corpus_pipeline, sys;
               corpus_pipeline.run(build_session('corpus'), sys.argv[1]).show()" DATA_FOLDER
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import benchmark_overlap, quality_rules, shingle_join, source_mix, token_blocks
from shoplens.session import data_path, fresh_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that fail no quality rule."""
    return quality_rules.keep_good_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id."""
    return shingle_join.keep_one_of_each(docs)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any item of the ``benchmark`` table."""
    return benchmark_overlap.drop_contaminated(docs, spark.read.parquet(data_path(data_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in an order that follows the sources' target weights throughout."""
    return source_mix.mixed_order(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in the order that the documents have in their files; returns what was written for each."""
    path = fresh_path(spark, "token-blocks")
    placed = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    token_blocks.write_token_blocks(placed, path, token_blocks.default_tokenizer(), order_by=("file", "row"))
    return token_blocks.read_token_digests(spark, path)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmarks),
    ("source mix", mix),
    ("token ids", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; their results stay in the shared folder."""
    docs = spark.read.parquet(data_path(data_dir, "documents"))
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""From stored documents to training sequences, in five stages.

Each stage is a function of (spark, docs, tables_dir) that reads what the stage
before it kept.  All but the last return documents with their columns unchanged;
the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.llm import contamination, near_duplicates, packing, quality, secrets
from wattsight.llm.texts import PART_BYTES
from wattsight.session import work_dir

# Documents that share so much of their text, or more, count as copies.
COPY_PERCENT = 80


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    model = quality.train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(quality.quality_score(model)(F.col("text")) >= quality.GOOD_SCORE)


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs, COPY_PERCENT)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    return contamination.without_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return secrets.redact(docs, secrets.infer_formats(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences that share the corpus's source mixture."""
    # Processes of the stages before still hold memory, so texts are encoded in small slices.
    return packing.pack(docs, slice_bytes=PART_BYTES)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("contamination", keep_uncontaminated),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents.

    Each stage's rows are written to a folder of this run under the session's
    checkpoint folder, so a lost executor costs no earlier stage again.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = f"{work_dir(spark)}/corpus-pipeline-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

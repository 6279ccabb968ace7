"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory, whose
labelled documents train the two filters. All stages except the last preserve the input schema.
The first stage drops null and empty texts, the third drops duplicate rows, and empty input yields
empty output. Texts are never truncated. Extra columns pass through regardless of their names,
and only ``doc_id`` and ``text`` are required.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.llm import jobs, packing, pii, quality, simhash, toxicity
from wakeline.scaling.workspace import new_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or classified as low quality."""
    return quality.drop_low_quality(docs, jobs.quality_model(spark, sf_dir))


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ``doc_id`` in each group."""
    return simhash.drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` for the affected rows."""
    return pii.mask_pii(docs, length="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence."""
    return packing.pack(jobs.training_pieces(docs))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``sf_dir`` documents, writing each output to the shared workspace."""
    output_dir = new_folder(spark, "corpus")
    df = jobs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_df = stage(spark, df, sf_dir)
        stage_df.write.parquet(f"{output_dir}/{name}")
        df = spark.read.schema(stage_df.schema).parquet(f"{output_dir}/{name}")
    return df

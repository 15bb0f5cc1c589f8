"""Production settings and helpers shared by the built-in reports and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm import mixing, quality
from wickline.llm.columns import held_out
from wickline.sources.tables import read_with_inferred_schema

QUALITY_FOLDS = 5
MODEL_FOLDS = 10
SOURCE_WEIGHTS = (5, 2, 1)


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Train a document classifier on the quality labels in ``data_dir``, excluding the held-out fold."""
    labels = read_with_inferred_schema(spark, data_dir, "labels").filter(
        ~held_out(QUALITY_FOLDS)
    )
    return quality.train_classifier(
        docs, labels.selectExpr("doc_id", "quality AS label")
    )


def build_source_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a source mix with 1.5 times the input word count and at most two epochs per source."""
    return mixing.plan_mix(docs, mixing.repeating_weights(docs, SOURCE_WEIGHTS))


def token_checksum_columns() -> list[Column]:
    """Return columns for a BPE round trip's token count and the checksums of its token ids and decoded bytes."""
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]

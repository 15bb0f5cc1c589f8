"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve their input columns, regardless of name, and
columns outside the document schema do not affect processing. Texts are never truncated. Null texts are treated as
empty, null ids and sources are treated as regular values, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm import bpe, mixing, personal_data, quality, recipe, simhash
from wickline.llm.columns import restore_columns, stash_columns
from wickline.sources.outputs import VersionedOutput, replace_table
from wickline.sources.partitions import open_table
from wickline.sources.tables import read_with_inferred_schema
from wickline.workspace import new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``.

    Identical texts get the same result, the threshold is inclusive, and all rows are kept if there are no labels.
    """
    return quality.filter_by_quality(
        docs, recipe.train_quality_model(spark, docs, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask personal data (PII) and the terms that could reveal it.

    No rows are dropped, and ``n_chars`` is updated when the text length changes. Duplicate rows each count as
    evidence and are masked identically.
    """
    masked_df = personal_data.sanitise(
        stash_columns(
            docs, "doc_id", "text", "n_chars", F.length("text").alias("old_length")
        )
    )
    n_chars = F.when(
        F.length("text") != F.col("old_length"), F.length("text")
    ).otherwise(F.col("n_chars"))
    return restore_columns(masked_df, docs, text=F.col("text"), n_chars=n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, and shuffle the documents into shards.

    Duplicate rows each count towards their source's size. Sampling is hash-based, so ties resolve deterministically.
    """
    return mixing.materialize_mix(docs, recipe.build_source_mix(docs))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's BPE token ids, with checksums of the ids and of the decoded text.

    Duplicate rows are encoded separately. Only the ``doc_id``, ``lang`` and ``source`` input columns are retained.
    """
    encoded_df = bpe.round_trip(
        docs.select("doc_id", "lang", "source", "text"), bpe.load_ranks()
    )
    return encoded_df.select(
        "doc_id", *recipe.token_checksum_columns(), "lang", "source", "token_ids"
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("personal_data", remove_personal_data),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to Parquet and reading it back.

    Rerunning with the same ``output`` resumes from the first incomplete stage. If ``output`` is omitted, results go
    to a new scratch directory under the shared directory.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoint = VersionedOutput(spark, f"{output}/{name}")
        docs = (
            open_table(spark, checkpoint.path)
            if checkpoint.exists()
            else replace_table(stage(spark, docs, sf_dir), checkpoint.path)
        )
    return docs

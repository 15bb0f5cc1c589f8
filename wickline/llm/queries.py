"""Built-in reports. Each takes ``(spark, data_dir)`` and applies one operator to a full table in the data directory."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm import (
    bpe,
    class_model,
    licences,
    mixing,
    neighbours,
    personal_data,
    quality,
    simhash,
    top_k,
    whitening,
)
from wickline.llm.columns import held_out
from wickline.llm.licence_templates import NAMES, NOTICES
from wickline.llm.recipe import (
    MODEL_FOLDS,
    QUALITY_FOLDS,
    train_quality_model,
    build_source_mix,
    token_checksum_columns,
)
from wickline.sources.tables import read_with_inferred_schema

NEAREST_EMBEDDINGS_SQL = (
    Path(__file__).parent / "sql" / "nearest_embeddings.sql"
).read_text(encoding="utf-8")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate cluster."""
    groups = simhash.near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    docs = read_with_inferred_schema(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    return mixing.count_sampled_words(build_source_mix(docs))


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, with the positions of four plain licence names as a baseline."""
    scanned = licences.scan_licences(_read_texts(spark, data_dir), NAMES + NOTICES)
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match.template < len(NAMES))
    ).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(base) AS long) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_union(labels, base.label)), ',') AS labels",
        "score",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII entity counts by kind, their checksum, and all spans as ``kind:start:end``."""
    kinds = [kind.name for kind in personal_data.KINDS]

    def filter_spans(*kind_names: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kind_names))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span["end"])
            ),
            ",",
        )

    return personal_data.find_personal_data(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with checksums of the token ids and the decoded bytes."""
    return bpe.round_trip(_read_texts(spark, data_dir), bpe.load_ranks()).select(
        "doc_id", *token_checksum_columns()
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a class-based model (90% training split) and a unigram baseline."""
    return class_model.score_texts(
        _read_texts(spark, data_dir), ~held_out(MODEL_FOLDS)
    ).selectExpr(
        "doc_id",
        "NOT learned AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score AS base_score",
        "score",
        "perplexity",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other embeddings by integer inner product for each embedding whose id is divisible by 100."""
    embeddings = read_with_inferred_schema(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", top_k.quantise("embedding").alias("vector"))
    return top_k.top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = _read_texts(spark, data_dir)
    scored = quality.with_quality_score(
        docs, train_quality_model(spark, docs, data_dir)
    )
    return scored.select(
        "doc_id", held_out(QUALITY_FOLDS).alias("held_out"), "score", "predicted"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5 nearest cosine neighbours found by graph search for each embedding whose id is divisible by 50."""
    vectors = read_with_inferred_schema(spark, data_dir, "embeddings").selectExpr(
        "vec_id", "embedding AS vector"
    )
    return neighbours.nearest_neighbours(
        vectors.filter("vec_id % 50 = 0"), neighbours.build_index(vectors), k=5
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's first 16 whitened components, one per row, with fit diagnostics.

    Values are first quantised in steps of 1/64 and shifted by a large offset, like unsigned codes. The model is fitted
    on deduplicated vectors. Rows with non-finite values or with codes that would overflow a long are dropped.
    """
    codes = F.transform(
        top_k.quantise("embedding", 64),
        lambda value: F.try_add(value, F.lit(1_000_000)),
    )
    vectors = read_with_inferred_schema(spark, data_dir, "embeddings").select(
        "vec_id", codes.alias("vector")
    )
    training_vectors = whitening.distinct_vectors(vectors)
    model = whitening.fit_whitening(training_vectors, n_components=16)
    whitened = whitening.whiten(
        vectors.withColumn("deviation", model.moments.deviation("vector")), model
    )
    return whitened.select(
        "vec_id", "deviation", F.posexplode("vector").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.moments.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        F.lit(whitening.identity_error(training_vectors, model)).alias(
            "identity_error"
        ),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_inferred_schema(spark, data_dir, "documents").select(
        "doc_id", "text"
    )

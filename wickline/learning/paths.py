"""Cluster the price paths that precede pattern events using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from wickline.learning.common import save_model
from wickline.operators.context import pattern_events
from wickline.operators.rows import aggregate, derive
from wickline.operators.shapes import SHAPE_LENGTH, with_shape
from wickline.sources.outputs import replace_table
from wickline.workspace import checkpoint


def learn_paths(
    bars: DataFrame, output: str, clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Assign a ``shape_cluster`` to each event that has a shape.

    The model is saved to ``output``, and each cluster's size and centroid are written to ``output/centres``.
    With fewer than two distinct shapes, training is skipped and all events are assigned to cluster 0.
    """
    shapes = checkpoint(
        pattern_events(with_shape(bars)).selectExpr(
            "symbol", "trade_date AS event_date", "shape"
        )
    )
    if shapes.selectExpr("min(shape) <=> max(shape)").first()[0]:
        clustered_df = derive(shapes, shape_cluster="0")
    else:
        features_df = shapes.withColumn("features", array_to_vector("shape"))
        model = KMeans(
            k=clusters, seed=seed, maxIter=30, tol=0.01, predictionCol="shape_cluster"
        ).fit(features_df)
        save_model(bars.sparkSession, model, output)
        clustered_df = model.transform(features_df)

    centroid_sql = ", ".join(f"avg(shape[{index}])" for index in range(SHAPE_LENGTH))
    centroids_df = aggregate(
        clustered_df,
        ["shape_cluster"],
        size="count(*)",
        centre=f"array({centroid_sql})",
    )
    replace_table(centroids_df, f"{output}/centres")
    return clustered_df.select("symbol", "event_date", "shape_cluster")

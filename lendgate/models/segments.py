"""Segment sellers by recency, frequency and monetary value (RFM) for offer targeting."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from lendgate.functions.dates import is_on_or_before
from lendgate.functions.expressions import literal, aliased_columns, map_lookup
from lendgate.policy import AS_OF
from lendgate.sources.folders import materialize
from lendgate.sources.tables import Data, Tables

MEASURES = ("sale_rows", "gtv", "idle_days")

# K-means converges once no centroid moves by more than this many standard deviations.
CENTRE_TOLERANCE = 0.02


def agent_segments(
    spark: SparkSession,
    data: Data,
    as_of: date = AS_OF,
    segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster sellers with k-means on log-transformed, standardised RFM features.

    Only sales with a positive amount are included. Segments are numbered by ascending centroid
    GTV, so that segment IDs are roughly comparable across runs.
    """
    sellers_df = materialize(
        Tables.of(spark, data)["agent_sales"]
        .filter(
            f"user_key IS NOT NULL AND amount > 0 AND {is_on_or_before('sold_at', as_of)}"
        )
        .groupBy("user_key")
        .agg(
            *aliased_columns(
                sale_rows="count(*)",
                gtv="sum(amount)",
                idle_days=f"datediff({literal(as_of)}, date(max(sold_at)))",
            )
        )
    )
    if sellers_df.isEmpty():
        return sellers_df.select("*", *aliased_columns(segment="0"))

    log_features = {f"log_{name}": f"log1p({name})" for name in MEASURES}
    features_df = sellers_df.select("*", *aliased_columns(**log_features))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(log_features), outputCol="point"),
            StandardScaler(inputCol="point", outputCol="features", withMean=True),
            KMeans(k=segments, seed=seed, tol=CENTRE_TOLERANCE),
        ]
    ).fit(features_df)
    centroids = model.stages[-1].clusterCenters()
    sorted_clusters = sorted(
        range(len(centroids)), key=lambda index: centroids[index][MEASURES.index("gtv")]
    )
    cluster_to_segment = {
        cluster: segment for segment, cluster in enumerate(sorted_clusters)
    }
    return model.transform(features_df).select(
        *sellers_df.columns,
        *aliased_columns(segment=map_lookup("prediction", cluster_to_segment)),
    )

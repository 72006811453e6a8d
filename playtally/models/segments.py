"""Player segmentation by launch, match and purchase counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.events import actor_id, type_counts
from playtally.sources.folders import materialize


def segment_players(
    events: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each actor's event counts by type and k-means `segment`, numbered from least to most active.

    Counts are log-scaled. Many players have identical counts, so the model is trained on the distinct
    feature vectors, weighted by their number of players.
    """
    players = materialize(
        events.groupBy(actor_id().alias("user_id"))
        .agg(*type_counts())
        .filter("user_id IS NOT NULL")
    )
    if players.isEmpty():
        return players.withColumn("segment", F.lit(0))
    count_columns = players.columns[1:]
    features = [F.log1p(name) for name in count_columns]
    points = (
        players.groupBy(*count_columns)
        .count()
        .withColumn("features", array_to_vector(F.array(*features)))
    )
    centres = (
        KMeans(k=num_segments, seed=seed, weightCol="count", maxIter=30, tol=0.01)
        .fit(points)
        .clusterCenters()
    )

    distances = F.array(
        *(
            sum((x - float(c)) ** 2 for x, c in zip(features, centre))
            for centre in sorted(centres, key=sum)
        )
    )
    return players.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )

"""K-means clustering of fuel mixes, with one cluster per fuel.

MLlib's KMeans supports neither custom initial centroids nor tie-breaking by name, and both are
needed for stable cluster labels across runs. Each iteration is one aggregation to seven rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, create_map, expr, lit

from wattledger.functions.numbers import aggregate_columns
from wattledger.schemas import FUELS
from wattledger.scratch import materialize

Centroids = dict[str, list[float]]


def _centroid_map_sql(centroids: Centroids) -> str:
    """Render the centroids as one SQL map literal so every iteration reuses the generated code."""
    entries = [
        f"'{name}', array({', '.join(f'{share!r}d' for share in centroid)})"
        for name, centroid in centroids.items()
    ]
    return f"map({', '.join(entries)})"


def _distance_sql(centroid: str) -> str:
    squared_diffs = [
        f"pow({fuel} - {centroid}[{index}], 2)" for index, fuel in enumerate(FUELS)
    ]
    return f"sqrt({' + '.join(squared_diffs)})"


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the nearest centroid's name. Ties at nine decimals are broken alphabetically."""
    return expr(
        f"array_min(transform(map_entries({_centroid_map_sql(centroids)}), centre -> "
        f"struct(floor({_distance_sql('centre.value')} * 1e9 + 0.5d), centre.key AS name))).name"
    )


def cluster_fuel_mixes(mixes: DataFrame, max_iterations: int = 20) -> DataFrame:
    """Cluster the fuel mix of each period and state, adding centroid distance and cluster size.

    Shares are clipped to [0, 1]. Each centroid is initialised to the one-hot vector of the fuel it
    is named after. An empty cluster keeps its previous centroid.
    """
    if max_iterations < 1:
        raise ValueError("clustering needs at least one iteration")
    clip_exprs = [f"least(greatest({fuel}, 0d), 1d) AS {fuel}" for fuel in FUELS]
    points = mixes.dropna(subset=list(FUELS)).selectExpr("period", "state", *clip_exprs)
    points = materialize(points, "mixes")

    centroids = {name: [float(name == fuel) for fuel in FUELS] for name in FUELS}
    assignment = lit("")
    for _ in range(max_iterations):
        previous_assignment = assignment
        assignment = _nearest_centroid(centroids)
        clusters = (
            points.withColumns({"previous": previous_assignment, "name": assignment})
            .groupBy("name")
            .agg(
                count("*").alias("size"),
                count_if(col("previous") != col("name")).alias("arrivals"),
                *aggregate_columns("avg", FUELS),
            )
            .collect()
        )
        centroids |= {
            cluster.name: [cluster[fuel] for fuel in FUELS] for cluster in clusters
        }
        if not any(cluster.arrivals for cluster in clusters):
            break

    sizes = dict.fromkeys(FUELS, 0) | {
        cluster.name: cluster.size for cluster in clusters
    }
    size_map = create_map(*[lit(item) for entry in sizes.items() for item in entry])
    return (
        points.withColumn("cluster_name", assignment)
        .withColumn("centre", expr(f"{_centroid_map_sql(centroids)}[cluster_name]"))
        .select(
            "period",
            "state",
            "cluster_name",
            expr(_distance_sql("centre")).alias("distance"),
            size_map[col("cluster_name")].cast("long").alias("cluster_size"),
        )
    )

"""K-means clustering of customers by their behavioural features."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.models.training import to_double_array, signed_log, warn_if_not_converged
from holdfast.operators.features import FEATURES
from holdfast.operators.materialize import checkpointed
from holdfast.sources.folders import Folder
from holdfast.sources.tables import Snapshots

_POINTS_PER_TASK = 500_000
_MIN_TASKS = 8


def cluster_customers(
    features: DataFrame, model_dir: Folder, num_clusters: int = 5, seed: int = 42
) -> DataFrame:
    """Return each customer's ``cluster_no`` and ``distance`` to the cluster centroid.

    Features are signed-log transformed and standardised. The scaling parameters and centroids are
    published in ``model_dir``. Fewer clusters are produced if there are too few distinct points.
    """
    log_scaled = checkpointed(
        features.selectExpr(
            "customer_id", *(f"{signed_log(name)} AS {name}" for name in FEATURES)
        )
    )
    stats = log_scaled.selectExpr(
        "count(*) AS customers", *map(_mean_stddev_sql, FEATURES)
    ).first()
    if not stats.customers:
        return log_scaled.selectExpr("customer_id", "0 AS cluster_no", "0D AS distance")
    scaling = {name: stats[name].asDict() for name in FEATURES}
    point = to_double_array(
        (
            f"({name} - {scale['mean']}D) / {scale['deviation']}D"
            if scale["deviation"]
            else "0"
        )
        for name, scale in scaling.items()
    )
    # K-means initialisation samples rows by position, so partition and sort by ID for determinism.
    num_partitions = max(_MIN_TASKS, stats.customers // _POINTS_PER_TASK)
    points = checkpointed(
        log_scaled.select("customer_id", point.alias("point"))
        .repartition(num_partitions, "customer_id")
        .sortWithinPartitions("customer_id")
    ).withColumn("features", array_to_vector("point"))

    model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.005).fit(points)
    warn_if_not_converged("clustering", model.summary.numIter, model.getMaxIter())
    assigned = model.transform(points)
    means = to_double_array(f"avg(point[{dim}])" for dim in range(len(FEATURES)))
    centroids = dict(sorted(assigned.groupBy("prediction").agg(means).collect()))
    with Snapshots(model_dir).publishing() as staging:
        staging.write_note(
            "clusters", {"scaling": scaling, "centres": list(centroids.values())}
        )

    cluster_no = (
        F.array_position(F.lit(list(centroids)), F.col("prediction")) - 1
    ).cast("int")
    centroid = F.array(*map(F.lit, centroids.values()))[cluster_no]
    sq_dist = " + ".join(
        f"pow(point[{dim}] - centre[{dim}], 2)" for dim in range(len(FEATURES))
    )
    return assigned.withColumns(
        {"cluster_no": cluster_no, "centre": centroid}
    ).selectExpr("customer_id", "cluster_no", f"sqrt({sq_dist}) AS distance")


def _mean_stddev_sql(name: str) -> str:
    stddev = f"if(min({name}) = max({name}), 0, stddev_pop({name}))"
    return f"struct(avg({name}) AS mean, {stddev} AS deviation) AS {name}"

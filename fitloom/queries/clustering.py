"""K-means and Gaussian mixture clustering queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators import kmeans
from fitloom.operators.mixture import assign_components
from fitloom.operators.mixture_fitting import refine_mixture, sweep_components
from fitloom.operators.scaling import fit_sparse_scaler
from fitloom.plans import clustering as studies
from fitloom.queries import inputs
from fitloom.runtime.workspace import make_unique_path, write_table
from fitloom.sources.tables import SPARSE_WIDTH, VECTOR_WIDTH, read_table


def mixture_clustering_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit five Gaussians to the scaled LibSVM data and return weights, means and covariances."""
    lines = read_table(spark, data_dir, "sparse_lines")
    return studies.mixture_study(lines, output or make_unique_path(spark, "mixture"))[
        "summary"
    ]


def kmeans_elbow_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the k-means cost on the scaled LibSVM data for k = 2, 4, ..., 20 (elbow method)."""
    lines = read_table(spark, data_dir, "sparse_lines")
    return studies.elbow_study(lines, output or make_unique_path(spark, "elbow"))[
        "summary"
    ]


def cluster_label_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit five clusters to the scaled LibSVM data and return the label distribution of each."""
    lines = read_table(spark, data_dir, "sparse_lines")
    return studies.label_profile_study(
        lines, output or make_unique_path(spark, "profile")
    )["summary"]


def clustering_selection_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare a k-means sweep and a mixture by silhouette; write the best model's assignments."""
    lines = read_table(spark, data_dir, "sparse_lines")
    return studies.selection_study(
        lines, output or make_unique_path(spark, "selection")
    )["summary"]


def vector_kmeans_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit five clusters to the raw vectors, write the assignments and summarise each cluster."""
    lines = read_table(spark, data_dir, "vector_lines")
    output = output or make_unique_path(spark, "vector-kmeans")
    return studies.kmeans_study(lines, output, width=VECTOR_WIDTH)["summary"]


def sparse_kmeans(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Scale the sparse points to unit variance and run k-means without densifying them."""
    points = inputs.sparse_points(spark, data_dir)
    scaled = fit_sparse_scaler(points, SPARSE_WIDTH).transform(points)
    clustering = kmeans.fit_kmeans(scaled, SPARSE_WIDTH, "point_id", k)
    return clustering.to_frame(spark).drop("sum_distance")


def kmeans_from_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten k-means iterations from the stored centres, preserving cluster ids."""
    cluster_ids, initial_mixture = inputs.cluster_starts(spark, data_dir)
    refined = kmeans.refine_centres(
        inputs.vectors(spark, data_dir), initial_mixture.means
    )
    coordinates = F.posexplode("centre").alias("feature", "coordinate")
    return refined.to_frame(spark, cluster_ids).select(
        "cluster_id", coordinates, "n_points", "wssse"
    )


def assign_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each vector to the nearest stored centre and write its cluster id and distance."""
    cluster_ids, mixture = inputs.cluster_starts(spark, data_dir)
    assigned = kmeans.assign_clusters(
        inputs.vectors(spark, data_dir), mixture.means, cluster_ids
    )
    assignments = assigned.select("line_id", "cluster_id", "distance")
    return write_table(assignments, output or make_unique_path(spark, "assignments"))


def clustering_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the clustering cost for the stored centres, per cluster and in total."""
    cluster_ids, mixture = inputs.cluster_starts(spark, data_dir)
    assigned = kmeans.assign_clusters(
        inputs.vectors(spark, data_dir), mixture.means, cluster_ids
    )
    return kmeans.clustering_cost(assigned, cluster_ids)


def mixture_from_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start from the stored mixture and fit the vectors until the likelihood converges."""
    cluster_ids, initial_mixture = inputs.cluster_starts(spark, data_dir)
    return refine_mixture(inputs.vectors(spark, data_dir), initial_mixture).to_frame(
        spark, cluster_ids
    )


def mixture_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vector to its most likely stored component; outliers have low ``log_density``."""
    cluster_ids, mixture = inputs.cluster_starts(spark, data_dir)
    assigned = assign_components(inputs.vectors(spark, data_dir), mixture, cluster_ids)
    return assigned.select("line_id", "cluster_id", "probability", "log_density")


def mixture_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit mixtures of one to eight components and flag the best by information criterion."""
    return sweep_components(inputs.vectors(spark, data_dir), VECTOR_WIDTH)

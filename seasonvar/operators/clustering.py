"""K-means grouping of town-months by their variability features (Spark MLlib).

The three deviations are packed into one vector, unscaled, in the order avg, min, max, and
clustered with Euclidean k-means. MLlib's k-means|| initialisation depends on how rows are laid
out in partitions, so :func:`fit_layout` fixes the layout (hash partitions by key, sorted within
each) to make a fit repeatable. Cluster labels are renumbered by sorted centre, so a label means
the same centre from one run to the next.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from seasonvar.operators.stats import FEATURE_COLUMNS

ON_INVALID = ("error", "skip")
VECTOR_COLUMN = "features"
# The feature table holds one row per town and calendar month, so it is small next to the readings;
# few partitions keep the per-iteration job overhead of k-means low. More rows get more partitions.
MIN_FIT_PARTITIONS = 4
FIT_PARTITION_ROWS = 250_000


class NullFeatureError(ValueError):
    """A feature row holds a NULL deviation and the job was asked to fail on it."""


class NoFeatureRowsError(ValueError):
    """No feature row is left to cluster."""


def any_null(columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def complete_rows(df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Rows with no NULL among ``columns``."""
    return df.where(~any_null(columns))


def require_clusterable(
    df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS, allow_null: bool = False
) -> int:
    """Check in one pass that rows exist and, unless ``allow_null``, none holds a NULL.

    Returns the number of rows.
    """
    seen = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(any_null(columns).cast("int")).alias("has_null"),
    ).first()
    if not allow_null and seen["has_null"]:
        raise _null_error(columns)
    if seen["rows"] == 0:
        raise NoFeatureRowsError("no feature row to cluster")
    return seen["rows"]


def _null_error(columns: Sequence[str]) -> NullFeatureError:
    return NullFeatureError(
        f"a feature row has a NULL in {list(columns)}; drop such rows with on_invalid='skip'"
    )


def assembler(columns: Sequence[str] = FEATURE_COLUMNS, on_invalid: str = "error") -> VectorAssembler:
    if on_invalid not in ON_INVALID:
        raise ValueError(f"unknown on_invalid {on_invalid!r}; expected one of {ON_INVALID}")
    return VectorAssembler(
        inputCols=list(columns), outputCol=VECTOR_COLUMN, handleInvalid=on_invalid
    )


def assemble_features(
    df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS, on_invalid: str = "error"
) -> DataFrame:
    """Add the ``features`` vector of ``columns``; NULLs fail the job or drop the row."""
    return assembler(columns, on_invalid).transform(df)


def vector_columns(vector: str | Column, names: Sequence[str]) -> list[Column]:
    """Unpack a vector column into one double column per name."""
    arr = vector_to_array(F.col(vector) if isinstance(vector, str) else vector)
    return [arr[i].alias(n) for i, n in enumerate(names)]


def fit_partitions(rows: int) -> int:
    """How many partitions a fit on so many feature rows takes."""
    return max(MIN_FIT_PARTITIONS, -(-rows // FIT_PARTITION_ROWS))


def fit_layout(df: DataFrame, keys: Sequence[str], partitions: int = MIN_FIT_PARTITIONS) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` and sort each partition, so a fit is repeatable."""
    return df.repartition(partitions, *keys).sortWithinPartitions(*keys)


@dataclass
class FittedClusters:
    """A fitted k-means pipeline with labels renumbered by sorted centre."""

    model: PipelineModel
    centres: list[tuple[float, ...]]
    relabel: list[int]

    @classmethod
    def from_model(cls, model: PipelineModel) -> FittedClusters:
        """Wrap a fitted pipeline, numbering its clusters by sorted centre."""
        raw = [tuple(float(x) for x in c) for c in model.stages[-1].clusterCenters()]
        order = sorted(range(len(raw)), key=lambda i: raw[i])
        relabel = [0] * len(raw)
        for new, old in enumerate(order):
            relabel[old] = new
        return cls(model=model, centres=[raw[i] for i in order], relabel=relabel)

    def save(self, path: str) -> None:
        """Store the fitted pipeline at ``path``, which must not exist yet.

        The label numbering is not stored: it follows from the centres again on load.
        """
        self.model.write().save(path)

    @classmethod
    def load(cls, path: str) -> FittedClusters:
        """A fit stored by :meth:`save`, labelling rows exactly as it did before."""
        return cls.from_model(PipelineModel.load(path))

    def sizes(self) -> list[int]:
        """Rows of the fit per label. A loaded fit no longer knows them."""
        sizes = [0] * len(self.centres)
        counts = self.model.stages[-1].summary.clusterSizes
        for old, new in enumerate(self.relabel):
            sizes[new] = counts[old]
        return sizes

    def cost(self) -> float:
        """Sum of the fit's squared distances to the nearest centre. A loaded fit no longer knows it."""
        return self.model.stages[-1].summary.trainingCost

    def label(self, prediction: Column) -> Column:
        mapping = F.array(*[F.lit(i) for i in self.relabel])
        return F.element_at(mapping, prediction + 1).cast("int")

    def transform(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """``keep`` columns plus ``prediction``, the renumbered label of the nearest centre."""
        out = self.model.transform(df)
        return out.select(*keep, self.label(F.col("prediction")).alias("prediction"))

    def squared_distances(self, columns: Sequence[str] = FEATURE_COLUMNS) -> Column:
        """Array of squared distances from a row's point to each centre, in label order."""
        dists = []
        for centre in self.centres:
            d = F.lit(0.0)
            for c, v in zip(columns, centre):
                d = d + F.pow(F.col(c) - F.lit(float(v)), 2)
            dists.append(d)
        return F.array(*dists)

    def nearest(self, columns: Sequence[str] = FEATURE_COLUMNS) -> Column:
        """The label of a row's nearest centre, the smallest of equals; NULL if a coordinate is."""
        dists = self.squared_distances(columns)
        label = F.array_position(dists, F.array_min(dists)) - 1
        return F.when(~any_null(columns), label).cast("int")

    def is_nearest(self, prediction: Column, columns: Sequence[str] = FEATURE_COLUMNS) -> Column:
        """True where ``prediction`` names a centre no farther than any other (ties allowed)."""
        dists = self.squared_distances(columns)
        own = F.element_at(dists, prediction + 1)
        return own <= F.array_min(dists) * F.lit(1.0 + 1e-12) + F.lit(1e-300)


def fit_kmeans(
    df: DataFrame,
    columns: Sequence[str] = FEATURE_COLUMNS,
    k: int = 10,
    max_iter: int = 100,
    init_steps: int = 10,
    seed: int = 1,
    tol: float = 1e-4,
    on_invalid: str = "error",
) -> FittedClusters:
    """Fit Euclidean k-means on the unscaled points of ``columns``.

    Fewer distinct points than ``k`` give fewer centres. Centres (k of them) are the only
    values brought to the driver.
    """
    kmeans = KMeans(
        k=k,
        maxIter=max_iter,
        initSteps=init_steps,
        tol=tol,
        seed=seed,
        featuresCol=VECTOR_COLUMN,
        predictionCol="prediction",
        distanceMeasure="euclidean",
        # The row solver is plain Lloyd iteration. The block solver fails outright when the
        # data holds fewer distinct points than k, and brings nothing for three dimensions.
        solver="row",
    )
    model = Pipeline(stages=[assembler(columns, on_invalid), kmeans]).fit(df)
    return FittedClusters.from_model(model)


CENTRE_SCHEMA = StructType(
    [
        StructField("prediction", IntegerType(), False),
        StructField("center_avg", DoubleType(), False),
        StructField("center_min", DoubleType(), False),
        StructField("center_max", DoubleType(), False),
    ]
)


def fitted_centres(spark: SparkSession, fitted: FittedClusters) -> DataFrame:
    """The rows of :func:`cluster_centres` for the rows of the fit itself, of which the fit knows
    the number in each cluster."""
    schema = StructType([*CENTRE_SCHEMA, StructField("size", LongType(), False)])
    labelled = enumerate(zip(fitted.centres, fitted.sizes(), strict=True))
    return spark.createDataFrame([(i, *c, size) for i, (c, size) in labelled if size], schema)


def cluster_centres(spark: SparkSession, fitted: FittedClusters, labelled: DataFrame) -> DataFrame:
    """One row per non-empty cluster: its label, centre and the number of rows it holds."""
    centres = spark.createDataFrame(
        [(i, *c) for i, c in enumerate(fitted.centres)], CENTRE_SCHEMA
    )
    sizes = labelled.groupBy("prediction").agg(F.count(F.lit(1)).cast(LongType()).alias("size"))
    # At most k centre rows: a proven bound for the broadcast.
    return sizes.join(F.broadcast(centres), "prediction", "inner").select(
        "prediction", "center_avg", "center_min", "center_max", "size"
    )

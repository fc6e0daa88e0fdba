"""Expanding-window regression, refitted on all records so far after each batch of a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillforge.errors import ModelNotFound
from rillforge.ml.specs import ModelSpec
from rillforge.operators.batching import assign_batches
from rillforge.operators.deduplication import latest_per_key
from rillforge.operators.messages import decode_messages
from rillforge.operators.regression import LeastSquares
from rillforge.schema import RecordSchema
from rillforge.session import cached
from rillforge.sources import storage
from rillforge.sources.scratch import materialize
from rillforge.sources.topics import POSITION_COLUMNS
from rillforge.streaming.ordered import MESSAGES_PER_STEP, OrderedFeed
from rillforge.streaming.tables import IncrementTable, KeyedTable

_VERSIONS_DDL = (
    "version bigint, snapshot_rows bigint, used_rows bigint, train_rmse double, "
    "intercept double, slopes array<double>"
)
_MEANS_DDL = "version bigint, category string, means array<double>"


class ExpandingWindowRegression:
    """Least-squares regression on numeric features and a single one-hot encoded category.

    Version v is trained on batches 1 to v. Fitting each version from scratch would reread early
    records every time. Least squares needs only running sums, so each record is read once, and one
    query solves all versions in an increment with the same results as separate fits. A model is
    stored as rows: its slopes and the means of the categories that its batch changed. The version
    for a final partial batch is also stored, and is updated as more records fill that batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: RecordSchema,
        spec: ModelSpec,
        batch_size: int,
        min_rows: int,
        step_size: int = MESSAGES_PER_STEP,
    ) -> None:
        (self._category,) = spec.features.categorical
        self._fit = LeastSquares(spec.features.numeric, spec.label)
        self._schema = schema.only(self._category, *spec.features.numeric, spec.label)
        self._folder = folder
        self._feed = OrderedFeed(spark, folder, step_size)
        self._batch_size = batch_size
        self._min_rows = min_rows

        moments_ddl = ", ".join(
            f"{name} double" for name in self._fit.moment_names if name != "n"
        )
        running_sums_ddl = (
            f"category string, snapshot_rows bigint, n bigint, {moments_ddl}"
        )
        self._carried = IncrementTable(
            spark, storage.join(folder, "sums"), running_sums_ddl
        )
        self._versions = KeyedTable(
            spark, storage.join(folder, "versions"), _VERSIONS_DDL, ["version"]
        )
        self._means = KeyedTable(
            spark,
            storage.join(folder, "category_means"),
            _MEANS_DDL,
            ["version", "category"],
        )

    def drain(self, stream_df: DataFrame) -> DataFrame:
        """Consume the stream in offset order and return all model versions with their training RMSE."""
        self._feed.drain(stream_df, self._extend)
        return self._versions.read()

    def predict(self, df: DataFrame, version: int) -> DataFrame:
        """Add a ``prediction`` column from a stored version. Unseen categories use the global intercept."""
        is_fitted_version = (F.col("version") == version) & (F.col("used_rows") > 0)
        model = self._versions.read().filter(is_fitted_version).first()
        if not model:
            raise ModelNotFound(f"{self._folder} holds no fitted version {version}")
        means_history_df = self._means.read().filter(F.col("version") <= version)
        mean_contribution = sum(
            slope * F.get("means", index) for index, slope in enumerate(model.slopes)
        )
        intercepts_df = latest_per_key(
            means_history_df, ["category"], ["version"]
        ).select(
            F.col("category").alias("_category"),
            (F.element_at("means", -1) - mean_contribution).alias("_intercept"),
        )
        terms = zip(model.slopes, self._fit.factors, strict=True)
        intercept = F.coalesce("_intercept", F.lit(model.intercept))
        prediction = sum(
            (slope * F.col(feature) for slope, feature in terms), intercept
        )
        join_condition = F.col(self._category).eqNullSafe(F.col("_category"))
        joined_df = df.join(materialize(intercepts_df), join_condition, "left")
        return joined_df.select(*df.columns, prediction.alias("prediction"))

    def _extend(self, messages_df: DataFrame, increment: int) -> None:
        prior_sums_df = self._carried.latest(before=increment)
        prior_record_count = prior_sums_df.agg(F.sum("snapshot_rows")).first()[0] or 0
        decoded_df = decode_messages(messages_df, self._schema).filter("is_record")
        with cached(
            decoded_df.select(*POSITION_COLUMNS, *self._schema.names)
        ) as records_df:
            batched_df = assign_batches(
                records_df, POSITION_COLUMNS, self._batch_size, prior_record_count
            )
            moments_df = self._fit.moments(
                batched_df.withColumnsRenamed(
                    {"batch_id": "version", self._category: "category"}
                ),
                ["version", "category"],
                F.count("*").alias("snapshot_rows"),
            )
            # Include the sums from earlier increments as version 0, which sorts before all batches.
            moments_df = materialize(
                moments_df.unionByName(prior_sums_df.withColumn("version", F.lit(0)))
            )
        additive_df = materialize(
            self._fit.make_additive(moments_df, "version", "category")
        )

        is_new = F.col("version") > 0
        models_df = self._fit.solve_expanding(additive_df, "version", ["snapshot_rows"])
        versions_df = models_df.filter(
            is_new & (F.col("snapshot_rows") >= self._min_rows)
        )
        self._means.upsert(increment, additive_df.filter(is_new & (F.col("n") > 0)))
        self._versions.upsert(
            increment,
            versions_df.withColumnsRenamed({"n": "used_rows", "rmse": "train_rmse"}),
        )
        sum_exprs = [
            F.sum(name).alias(name)
            for name in ("snapshot_rows", *self._fit.moment_names)
        ]
        self._carried.write(increment, additive_df.groupBy("category").agg(*sum_exprs))

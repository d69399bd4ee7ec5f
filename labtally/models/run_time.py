"""Predict an experiment's run time from its user and its compounds.

    ln(run time) = base + slope * ln(compounds) + user effect + mean of the compound effects

A small regression fits the base, the slope, and a prior for each compound's effect based on its
atom count. The effects are then fitted alternately (backfitting), each shrunk towards its prior.
They are stored in DataFrames, since one-hot coefficients would all have to fit in a single process.
"""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.functions.formulas import atom_count, is_formula
from labtally.functions.lists import SEPARATOR
from labtally.functions.run_times import positive_run_time
from labtally.functions.times import received_before
from labtally.operators.joins import lookup_join
from labtally.operators.matrix import SparseMatrix
from labtally.operators.usage import (
    explode_compound_uses,
    deduplicate_baskets,
    explode_baskets,
)
from labtally.scratch import materialize
from labtally.sources.feeds import EXPERIMENT_FEED
from labtally.sources.tables import read_compounds, read_experiments


@dataclass(frozen=True)
class Trend:
    """Global coefficients shared by all users and compounds."""

    base: float = 0.0
    per_log_size: float = 0.0
    without_list: float = 0.0
    per_bulk: float = 0.0

    def at(self, size: Column) -> Column:
        log_size, is_empty = _size_terms(size)
        return self.base + self.per_log_size * log_size + self.without_list * is_empty


@dataclass(frozen=True)
class RunTimeModel:
    """Fitted trend with effect tables for users (`user_id`, `user_effect`) and compounds (`item`, `effect`)."""

    trend: Trend
    users: DataFrame
    compounds: DataFrame

    def predict(self, experiments: DataFrame) -> DataFrame:
        """Add `predicted_run_time`. Unseen users and compounds get a zero (average) effect."""
        # Materialize to keep the row ids stable; recomputation could assign different ones.
        indexed = materialize(
            experiments.withColumn("_row", F.monotonically_increasing_id())
        )
        compound_effects = self.compounds.withColumnRenamed("item", "compound_id")
        basket_effects = (
            lookup_join(
                explode_compound_uses(indexed, "_row"),
                compound_effects,
                "compound_id",
                "left",
            )
            .groupBy("_row")
            .agg(
                F.count("*").alias("size"),
                F.avg(F.zeroifnull("effect")).alias("list_effect"),
            )
        )
        user_effects = lookup_join(
            indexed.select("_row", "user_id"), self.users, "user_id"
        )
        with_effects = indexed.join(user_effects.drop("user_id"), "_row", "left").join(
            basket_effects, "_row", "left"
        )
        log_time = self.trend.at(F.zeroifnull("size"))
        log_time += F.zeroifnull("user_effect") + F.zeroifnull("list_effect")
        # Clamp to the minimum run time of 1, and round to hide noise from the summation order.
        prediction = F.round(F.exp(F.greatest(log_time, F.lit(0.0))), 6)
        return with_effects.select(
            *experiments.columns, prediction.alias("predicted_run_time")
        )


def fit_run_time_model(
    experiments: DataFrame,
    compounds: DataFrame,
    passes: int = 3,
    shrinkage: float = 1.0,
) -> RunTimeModel:
    """Fit the model on experiments with a positive run time.

    `shrinkage` is the weight of each effect's prior, expressed as a number of experiments.
    """
    training_data = experiments.filter(F.col("experiment_run_time") > 0)
    log_time = F.avg(F.log("experiment_run_time")).alias("log_time")
    baskets = deduplicate_baskets(training_data, per=["user_id"], measures=[log_time])
    # Ids containing the separator never appear in a basket and could collide with a user's term.
    log_atom_counts = materialize(_compute_centered_log_atom_counts(compounds)).filter(
        ~F.col("item").contains(SEPARATOR)
    )

    with SparseMatrix(_build_model_terms(baskets)) as design_matrix:
        with_atom_counts = design_matrix.product(
            log_atom_counts.toDF("item", "list_effect")
        )
        trend = Trend() if baskets.isEmpty() else _fit_trend(with_atom_counts)
        priors = log_atom_counts.select(
            "item", (F.col("effect") * trend.per_bulk).alias("guess")
        )
        weight = F.col("weight")
        residual = F.col("log_time") - trend.at(F.col("size"))

        def aggregate_residuals(df: DataFrame, row_weight: Column) -> DataFrame:
            totals = F.sum(row_weight * residual).alias("excess"), F.sum(
                row_weight
            ).alias("share")
            return df.groupBy("item").agg(*totals)

        user_baskets = baskets.withColumn("item", _user_term()).dropna(subset="item")
        user_stats = materialize(aggregate_residuals(user_baskets, weight))
        compound_stats = materialize(
            aggregate_residuals(explode_baskets(baskets), weight / F.col("size"))
            .join(priors, "item", "full")
            .fillna(0.0)
        )

        compound_effects = priors.withColumnRenamed("guess", "effect")
        user_effects = materialize(
            _fit_users(design_matrix, user_stats, compound_effects, shrinkage)
        )
        for _ in range(passes):
            refitted = _refit_compounds(
                design_matrix, compound_stats, compound_effects, user_effects, shrinkage
            )
            compound_effects = materialize(refitted)
            user_effects = materialize(
                _fit_users(design_matrix, user_stats, compound_effects, shrinkage)
            )
    user_effects = user_effects.select(
        F.substr("item", F.lit(len(SEPARATOR) + 1)), "effect"
    )
    return RunTimeModel(
        trend, user_effects.toDF("user_id", "user_effect"), compound_effects
    )


def _user_term() -> Column:
    """Return the user's term key, prefixed so it cannot collide with a compound in any basket."""
    return F.concat(F.lit(SEPARATOR), "user_id")


def _build_model_terms(baskets: DataFrame) -> DataFrame:
    """Build design matrix rows: each basket's compound and user terms, with their weights."""
    size = F.col("size")
    user_terms = F.array_compact(F.array(_user_term()))
    compound_weights = F.array_repeat(F.try_divide(F.lit(1.0), size), size)
    return baskets.select(
        F.concat(F.coalesce("items", F.array()), user_terms).alias("items"),
        F.concat(
            compound_weights, F.array_repeat(F.lit(1.0), F.size(user_terms))
        ).alias("entries"),
        "weight",
        "size",
        "log_time",
    )


def _add_residual_error(
    design_matrix: SparseMatrix, stats: DataFrame, effects: DataFrame
) -> DataFrame:
    """Add `error`, the weighted sum of each term's residuals after subtracting `effects`."""
    explained = design_matrix.gram_product(effects.toDF("item", "explained"))
    error = F.col("excess") - F.zeroifnull("explained")
    return stats.join(explained, "item", "left").withColumn("error", error)


def _fit_users(
    design_matrix: SparseMatrix,
    stats: DataFrame,
    compound_effects: DataFrame,
    shrinkage: float,
) -> DataFrame:
    effect = F.col("error") / (F.col("share") + shrinkage)
    return _add_residual_error(design_matrix, stats, compound_effects).select(
        "item", effect.alias("effect")
    )


def _refit_compounds(
    design_matrix: SparseMatrix,
    stats: DataFrame,
    compound_effects: DataFrame,
    user_effects: DataFrame,
    shrinkage: float,
) -> DataFrame:
    """Update each compound effect by its baskets' mean residual, weighting small baskets more."""
    partial_residual = F.col("error") + F.col("share") * F.zeroifnull("effect")
    effect = (partial_residual + shrinkage * F.col("guess")) / (
        F.col("share") + shrinkage
    )
    return (
        _add_residual_error(design_matrix, stats, compound_effects.union(user_effects))
        .join(compound_effects, "item", "left")
        .select("item", effect.alias("effect"))
    )


def _size_terms(size: Column) -> tuple[Column, Column]:
    return F.log(F.greatest(size, F.lit(1))), (size == 0).cast("double")


def _compute_centered_log_atom_counts(compounds: DataFrame) -> DataFrame:
    """Compute the mean-centered log atom count of each compound with a valid formula."""
    formula = F.col("compound_structure")
    log_counts = (
        compounds.filter(F.col("compound_id").isNotNull() & is_formula(formula))
        .groupBy(F.col("compound_id").alias("item"))
        .agg(F.avg(F.log(atom_count(formula))).alias("effect"))
    )
    return log_counts.withColumn(
        "effect", F.col("effect") - log_counts.agg(F.avg("effect")).scalar()
    )


def _fit_trend(baskets: DataFrame) -> Trend:
    features = array_to_vector(F.array(*_size_terms(F.col("size")), "list_effect"))
    regression = LinearRegression(
        labelCol="log_time", weightCol="weight", regParam=1e-3, solver="normal"
    )
    model = regression.fit(baskets.withColumn("features", features))
    return Trend(model.intercept, *map(float, model.coefficients))


def predict_run_time(
    spark: SparkSession, data_dir: str, as_of: str = "2025-07-01"
) -> DataFrame:
    """Train on rows received before `as_of` and predict the run time of every later row."""
    experiments = read_experiments(spark, data_dir)
    is_training = received_before(as_of)
    model = fit_run_time_model(
        experiments.filter(is_training), read_compounds(spark, data_dir)
    )
    return model.predict(
        experiments.filter(~is_training).select(*EXPERIMENT_FEED.columns)
    )


def impute_run_times(experiments: DataFrame, compounds: DataFrame) -> DataFrame:
    """Return rows with a null or non-positive run time, with predictions fitted on the rest."""
    to_impute = experiments.filter(positive_run_time().isNull()).select(
        *EXPERIMENT_FEED.columns
    )
    return fit_run_time_model(experiments, compounds).predict(to_impute)


def fill_missing_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid experiment run times, which are excluded from usage totals."""
    return impute_run_times(
        read_experiments(spark, data_dir), read_compounds(spark, data_dir)
    )

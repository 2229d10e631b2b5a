"""Asking price models. They are fitted on log prices, so all effects are multiplicative."""

import math
from dataclasses import dataclass

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    lit,
    log,
    lower,
    regr_intercept,
    regr_slope,
    when,
)

from casario.lineage import checkpoint_df, written
from casario.models.evaluation import clip_and_fill, log_median
from casario.operators.silver import with_title_parts, with_unit_price
from casario.operators.skew import lookup_join
from casario.schemas import MARKET_KEYS

_SEGMENT_KEYS = ("operation", "property_type")

# Smoothing pseudo-count: each location effect is shrunk as if it had this many extra listings with zero effect.
_PRIOR_LISTINGS = 2

# Unit prices more than 4x off their segment median are mostly typos and placeholders, so they get a near-zero weight.
_MAX_PLAUSIBLE_LOG_ERROR = math.log(4)
_OUTLIER_WEIGHT = 1e-4


def prepare_price_inputs(listings: DataFrame, *extra_columns: str) -> DataFrame:
    """Drop listings without an area and select ``extra_columns`` plus the ``PriceModel`` input columns."""
    return with_title_parts(listings.dropna(subset="area_m2")).select(
        *extra_columns,
        *MARKET_KEYS,
        lower("parish").alias("parish"),
        "kind",
        "bedrooms",
        "bathrooms",
        "area_m2",
        "price_eur",
    )


def _with_features(inputs: DataFrame) -> DataFrame:
    size_features = {
        "_area": log("area_m2"),
        "_beds": clip_and_fill("bedrooms", 0, 8),
        "_baths": clip_and_fill("bathrooms", 0, 6),
    }
    hasher = FeatureHasher(
        inputCols=[*_SEGMENT_KEYS, "kind"], outputCol="_kinds", numFeatures=256
    )
    assembler = VectorAssembler(
        inputCols=[*size_features, "_kinds"], outputCol="features"
    )
    return assembler.transform(hasher.transform(inputs.withColumns(size_features)))


def _smoothed_mean(residual: Column) -> Column:
    return F.sum(residual * col("weight")) / (F.sum("weight") + _PRIOR_LISTINGS)


@dataclass(frozen=True)
class PriceModel:
    """Additive model of the log price per square metre.

    The four terms are the segment median (by operation and property type), a city effect, a parish effect, and a
    regression on size, rooms and kind. The first three are DataFrames, so the model scales to any number of locations.
    """

    overall_level: float
    segments: DataFrame
    cities: DataFrame
    parishes: DataFrame
    regression: LinearRegressionModel

    @classmethod
    def fit(cls, inputs: DataFrame) -> "PriceModel | None":
        """Fit on the priced rows from ``prepare_price_inputs``, each term on the residuals of the previous terms.

        Returns ``None`` if no row has a price.
        """
        training = with_unit_price(inputs).withColumn("label", log("eur_m2"))
        label = col("label")
        overall_level = training.agg(log_median(label)).first()[0]
        if overall_level is None:
            return None
        segments = written(
            training.groupBy(*_SEGMENT_KEYS).agg(log_median(label).alias("level"))
        )
        training = lookup_join(training, segments, _SEGMENT_KEYS).withColumn(
            "label", label - col("level")
        )
        training = training.withColumn(
            "weight",
            when(F.abs(label) < _MAX_PLAUSIBLE_LOG_ERROR, 1.0).otherwise(
                _OUTLIER_WEIGHT
            ),
        )

        location_effects = []
        for keys in (["city"], ["city", "parish"]):
            effect_column = f"{keys[-1]}_effect"
            location_effects.append(
                written(
                    training.groupBy(keys).agg(
                        _smoothed_mean(label).alias(effect_column)
                    )
                )
            )
            training = lookup_join(training, location_effects[-1], keys).withColumn(
                "label", label - col(effect_column)
            )
        regression = LinearRegression(
            weightCol="weight", regParam=0.001, solver="normal"
        )
        return cls(
            overall_level,
            segments,
            *location_effects,
            regression.fit(_with_features(checkpoint_df(training))),
        )

    def predict(self, inputs: DataFrame) -> DataFrame:
        """Add ``predicted_eur`` and ``baseline_eur`` (segment median only). Unseen locations get a zero effect."""
        joined = lookup_join(inputs, self.segments, _SEGMENT_KEYS, "left")
        joined = lookup_join(
            lookup_join(joined, self.cities, ["city"], "left"),
            self.parishes,
            ["city", "parish"],
            "left",
        )
        joined = joined.fillna(
            {"level": self.overall_level, "city_effect": 0.0, "parish_effect": 0.0}
        )
        baseline = col("area_m2") * exp("level")
        effects = (
            col("city_effect")
            + col("parish_effect")
            + clip_and_fill(
                "prediction", -_MAX_PLAUSIBLE_LOG_ERROR, _MAX_PLAUSIBLE_LOG_ERROR
            )
        )
        return self.regression.transform(_with_features(joined)).select(
            *inputs.columns,
            (baseline * exp(effects)).alias("predicted_eur"),
            baseline.alias("baseline_eur"),
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.cities.write.parquet(f"{path}/cities")
        self.parishes.write.parquet(f"{path}/parishes")
        self.segments.withColumn(
            "overall_level", lit(self.overall_level)
        ).write.parquet(f"{path}/segments")
        self.regression.save(f"{path}/regression")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceModel":
        """Load a saved model."""
        segments, *location_effects = (
            spark.read.parquet(f"{path}/{name}")
            for name in ("segments", "cities", "parishes")
        )
        regression = LinearRegressionModel.load(f"{path}/regression")
        return cls(
            segments.first().overall_level,
            segments.drop("overall_level"),
            *location_effects,
            regression,
        )


def evaluate_price_predictions(predictions: DataFrame) -> dict:
    """Return the number of priced ``listings`` and the median absolute log error of the ``model`` and ``baseline``."""
    errors = [
        log_median(F.abs(log(col(column) / col("price_eur")))).alias(name)
        for name, column in {
            "model": "predicted_eur",
            "baseline": "baseline_eur",
        }.items()
    ]
    return (
        predictions.agg(count("price_eur").alias("listings"), *errors).first().asDict()
    )


def fit_area_price_curves(listings: DataFrame, min_listings: int = 10) -> DataFrame:
    """Regress log price on log area per market. Coefficients are null with too few listings or a constant area."""
    log_price = log("price_eur")
    log_area = log("area_m2")
    can_fit = (count("*") >= min_listings) & (F.min("area_m2") < F.max("area_m2"))
    return (
        with_unit_price(listings)
        .groupBy(*MARKET_KEYS)
        .agg(
            count("*").alias("listings"),
            when(can_fit, regr_intercept(log_price, log_area)).alias("intercept"),
            when(can_fit, regr_slope(log_price, log_area)).alias("elasticity"),
        )
    )

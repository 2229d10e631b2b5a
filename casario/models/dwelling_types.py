"""Classify a listing's dwelling type from its text and size features."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    concat,
    concat_ws,
    count,
    get,
    lit,
    log,
    lower,
    regexp_extract_all,
    transform,
    when,
)

from casario.functions.text import coalesce_or_empty
from casario.lineage import checkpoint_df

_NUM_HASH_FEATURES = 1 << 13


def _words(text_column: str) -> Column:
    return regexp_extract_all(
        lower(coalesce_or_empty(text_column)), lit(r"[\p{L}\p{M}]{2,}"), 0
    )


def _tokenize_listing() -> Column:
    """Tokenize a listing. Title tokens are prefixed because titles name the dwelling and descriptions mostly do not."""
    size_features = {
        "area": F.round(2 * log("area_m2")),
        "bedrooms": col("bedrooms"),
        "bathrooms": col("bathrooms"),
    }
    return concat(
        transform(_words("title"), lambda word: concat(lit("title:"), word)),
        _words("description"),
        array(
            *[concat_ws(":", lit(name), value) for name, value in size_features.items()]
        ),
    )


def infer_dwelling_types(listings: DataFrame) -> tuple[DataFrame, dict]:
    """Predict ``property_type_detail`` for every listing, training on the labelled rows that are not ``held_out``.

    The model is a logistic regression with L1 regularization, so only the most predictive tokens get nonzero weights.
    Returns the listing ids and labels with ``predicted_type`` and ``confidence``, and a dict of metrics: the number of
    labelled held-out ``listings``, and the accuracy of the ``model`` and of the majority-class ``baseline``.
    """
    actual_type = col("property_type_detail")
    hasher = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    base_columns = ["listing_id", "held_out", "property_type_detail"]
    examples = checkpoint_df(
        hasher.transform(listings.withColumn("tokens", _tokenize_listing())).select(
            *base_columns, "features"
        )
    )
    training = examples.where(actual_type.isNotNull() & ~col("held_out"))

    # Safe to collect: the classes come from the site's short keyword list. They are sorted most frequent first.
    class_counts = training.groupBy(actual_type).count().collect()
    classes = [
        name
        for name, _ in sorted(
            class_counts, key=lambda row: (-row["count"], row.property_type_detail)
        )
    ]
    majority_class = lit(classes[0] if classes else None).cast("string")
    predicted_type = majority_class
    confidence = when(majority_class.isNotNull(), 1.0)
    if len(classes) > 1:
        classifier = LogisticRegression(regParam=0.01, elasticNetParam=1, maxIter=20)
        examples = classifier.fit(
            training.withColumn("label", array_position(lit(classes), actual_type) - 1)
        ).transform(examples)
        predicted_type = get(lit(classes), col("prediction").cast("int"))
        confidence = array_max(vector_to_array("probability"))

    predictions = examples.select(
        *base_columns,
        predicted_type.alias("predicted_type"),
        confidence.alias("confidence")
    )
    metrics = predictions.where(col("held_out") & actual_type.isNotNull()).agg(
        count("*").alias("listings"),
        avg((actual_type == col("predicted_type")).cast("int")).alias("model"),
        avg((actual_type == majority_class).cast("int")).alias("baseline"),
    )
    return predictions, metrics.first().asDict()

"""Linear models with vendor history features. History is stored as a table, so it scales to any number of vendors."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit

from ledgerloom.functions.codes import CURRENCY_CODES
from ledgerloom.functions.numbers import or_zero
from ledgerloom.models.store import ModelStore
from ledgerloom.sinks.folders import Folder

_HISTORY_SCHEMA = "vendor_id bigint, vendor_rows bigint, vendor_total double"
_WEIGHTS_FILE = "weights.json"

# Further decimal places only reflect task completion order. Rounding them off makes scores reproducible.
_WEIGHT_DECIMALS = 5


def one_hot_currencies() -> dict[str, Column]:
    """Return a one-hot feature column for each known currency."""
    return {
        f"in_{code}": col("currency_id") == currency_id
        for currency_id, code in CURRENCY_CODES.items()
    }


def _join_vendor_history(df: DataFrame, version: Folder) -> DataFrame:
    history_df = df.sparkSession.read.schema(_HISTORY_SCHEMA).parquet(
        f"{version.uri}/history"
    )
    return df.join(history_df, "vendor_id", "left")


@dataclass(frozen=True)
class VendorModel:
    """A linear model over rows with a ``vendor_id`` and, for training, a ``label``.

    A saved version consists of the vendor history table and one weight per named feature, so it is human-readable
    and can be applied as a plain column expression.

    Attributes:
        features: Takes the row count and label sum of the vendor's training rows, and returns the feature
            columns by name. Nulls are treated as 0.
        estimator: Returns the Spark ML estimator used to fit the weights.
    """

    features: Callable[[Column, Column], dict[str, Column]]
    estimator: Callable[[], Estimator]

    def train(self, df: DataFrame, store: ModelStore) -> bool:
        """Fit and save a new model version. Return ``False`` without saving if the training data is empty."""
        if df.isEmpty():
            return False
        history_df = df.groupBy("vendor_id").agg(
            count("*").alias("vendor_rows"), F.sum("label").alias("vendor_total")
        )
        # Leave each row out of its own vendor's history to prevent target leakage.
        features = self._values(
            col("vendor_rows") - 1, col("vendor_total") - col("label")
        )
        vector = array_to_vector(array(*features.values()))
        with store.versions.publish() as version:
            history_df.write.parquet(f"{version.uri}/history")
            model = self.estimator().fit(
                _join_vendor_history(df, version).select(
                    vector.alias("features"), "label"
                )
            )
            weights = zip(
                ["intercept", *features],
                [model.intercept, *model.coefficients.toArray()],
                strict=True,
            )
            version.write_note(
                _WEIGHTS_FILE,
                json.dumps(
                    {name: round(value, _WEIGHT_DECIMALS) for name, value in weights}
                ),
            )
        return True

    def score(self, df: DataFrame, store: ModelStore) -> DataFrame:
        """Add the ``weighted_sum`` of the features, using the latest saved model version."""
        version = store.versions.latest()
        weights = json.loads(version.read_note(_WEIGHTS_FILE))
        features = self._values(col("vendor_rows"), col("vendor_total"))
        weighted_sum = sum(
            (value * weights[name] for name, value in features.items()),
            lit(weights["intercept"]),
        )
        return _join_vendor_history(df, version).withColumn(
            "weighted_sum", weighted_sum
        )

    def _values(self, vendor_rows: Column, vendor_total: Column) -> dict[str, Column]:
        features = self.features(or_zero(vendor_rows), or_zero(vendor_total))
        return {
            name: or_zero(feature.cast("double")) for name, feature in features.items()
        }

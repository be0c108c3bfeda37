"""Predict a vehicle's travel time between consecutive devices.

A leg's log duration is modelled as a sum of effects, each fitted to the residuals of the previous
ones. Each effect is a median, making it robust to mid-trip stops, and is shrunk towards zero for
groups with few legs. The model is a set of tables that grows with the number of plates, so it is
applied with joins rather than held in memory.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platetrace.functions.clock import DAY_S, QUARTER_HOUR_S, is_weekend, slot_number
from platetrace.operators.tracks import LINK_KEY
from platetrace.scale.quantiles import FREQUENCY, percentiles
from platetrace.scale.scratch import materialize

# Each effect's grouping columns and shrinkage: the leg count at which a group's median is halved.
_EFFECTS = (
    (("weekend", "hour"), 20.0),
    (("one_end", "other_end"), 0.5),
    (LINK_KEY, 2.0),
    (("weekend", "quarter_hour"), 20.0),
    (("plate",), 10.0),
)
# Fallback prediction when there are no training legs.
_PRIOR_S = 120
# Log values are quantized to hundredths, so medians can be computed from small frequency tables.
_LOG_STEPS = 100


@dataclass(frozen=True)
class TravelTimeModel:
    """The median leg duration and one table per effect with its grouping columns and ``effect``."""

    typical_s: float
    effects: tuple[DataFrame, ...] = ()

    @classmethod
    def fit(cls, legs: DataFrame) -> "TravelTimeModel":
        """Fit the model. ``legs`` is scanned once per effect, so pass a materialized table."""
        median = F.percentile("duration_s", 0.5, frequency=F.col("count"))
        model = cls(
            legs.groupBy("duration_s").count().agg(median).first()[0] or _PRIOR_S
        )
        observed = F.log(F.col("duration_s") / model.typical_s) * _LOG_STEPS
        leg_count = F.sum(FREQUENCY).alias("legs")
        for group_cols, shrinkage in _EFFECTS:
            residuals = model._explain(legs).withColumn(
                "rest", F.rint(observed - F.col("explained"))
            )
            medians = percentiles(
                residuals, group_cols, "rest", {"median": 50}, [leg_count]
            )
            effect = F.col("median") * F.col("legs") / (F.col("legs") + shrinkage)
            effect_df = materialize(
                medians.select(*group_cols, effect.alias("effect")), "effect"
            )
            model = cls(model.typical_s, (*model.effects, effect_df))
        return model

    def predict(self, departures: DataFrame) -> DataFrame:
        """Add ``predicted_s`` to rows with ``plate, from_time, from_device, to_device``."""
        predicted = self.typical_s * F.exp(F.col("explained") / _LOG_STEPS)
        return self._explain(departures).select(
            *departures.columns, predicted.alias("predicted_s")
        )

    def _explain(self, departures: DataFrame) -> DataFrame:
        slots_per_day = F.lit(DAY_S // QUARTER_HOUR_S)
        df = departures.withColumns(
            {
                "weekend": is_weekend("from_time"),
                "hour": F.hour("from_time"),
                "quarter_hour": F.pmod(
                    slot_number("from_time", QUARTER_HOUR_S), slots_per_day
                ),
                "one_end": F.least(*LINK_KEY),
                "other_end": F.greatest(*LINK_KEY),
                "explained": F.lit(0.0),
            }
        )
        for effect_df in self.effects:
            df = (
                df.join(effect_df, effect_df.drop("effect").columns, "left")
                .withColumn(
                    "explained", F.col("explained") + F.coalesce("effect", F.lit(0.0))
                )
                .drop("effect")
            )
        return df

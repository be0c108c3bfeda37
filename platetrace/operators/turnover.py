"""Day-over-day turnover of the vehicle population."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platetrace.operators.passages import filter_sightings


def daily_plate_turnover(passages: DataFrame, known_plates: DataFrame) -> DataFrame:
    """Count total, new and returning plates per date.

    A plate is new if it has no earlier sighting and is not in ``known_plates``, and returning if
    it was also seen on the previous day.
    """
    plate_dates = filter_sightings(passages).select(
        "plate", F.to_date("pass_time").alias("pass_date")
    )
    # Known plates get a row with a null date, which sorts first so they are not counted as new.
    history = plate_dates.unionByName(
        known_plates.select("plate"), allowMissingColumns=True
    ).distinct()
    plate_window = Window.partitionBy("plate").orderBy("pass_date")
    return (
        history.withColumns(
            {
                "is_new": F.row_number().over(plate_window) == 1,
                "returns": F.datediff(
                    "pass_date", F.lag("pass_date").over(plate_window)
                )
                == 1,
            }
        )
        .filter(F.isnotnull("pass_date"))
        .groupBy("pass_date")
        .agg(
            F.count("*").alias("plates"),
            F.count_if("is_new").alias("new_plates"),
            F.count_if("returns").alias("returning_plates"),
        )
    )

"""Repair the warning table after device coordinates have been corrected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platetrace.jobs.updates import Detector
from platetrace.operators.detection import attach_device_names
from platetrace.operators.hops import hops_from_state
from platetrace.operators.tuning import recheck_hops
from platetrace.scale.scratch import materialize
from platetrace.sinks.keyed import FIRST_BATCH
from platetrace.sinks.stores import Stores


def repair_warnings(
    stores: Stores, passages: DataFrame, old_locations: DataFrame, detector: Detector
) -> DataFrame:
    """Delete, insert and update warnings to match the detector's locations; return the changes.

    If the plate state was seeded, warnings involving the seeded sightings are rechecked too.

    Args:
        passages: the passages that produced the stored warnings.
        old_locations: the device locations used to compute the stored warnings.
    """
    hops = hops_from_state(passages, stores.last_seen.written(FIRST_BATCH))
    changes = recheck_hops(hops, old_locations, detector.locations, detector.rule)
    changes = materialize(changes, "rechecked")
    is_withdrawn = F.col("outcome") == "withdrawn"
    upserts = detector.stamped(
        attach_device_names(changes.filter(~is_withdrawn), detector.names)
    )
    stores.warnings.amend(upserts, remove=changes.filter(is_withdrawn))
    return changes

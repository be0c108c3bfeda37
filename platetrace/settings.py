"""Sentinel values and thresholds for plate validation, warnings and trips."""

from dataclasses import dataclass

# Sentinel values that cameras report for an unreadable plate or an unmeasured speed.
PLACEHOLDER_PLATES = ("00000000", "null")
UNMEASURED_SPEED = "0"

# A trip ends when the vehicle is not seen for longer than this.
TRIP_GAP_S = 1800


@dataclass(frozen=True)
class DetectionRule:
    """Thresholds for deciding that two sightings of one plate cannot be the same vehicle.

    Attributes:
        max_speed_mps: a warning requires an implied speed strictly above this.
        min_distance_km: a warning requires a distance strictly above this, since clock errors
            dominate between nearby devices.
        pad_s: added to every time gap to allow for clock skew between devices.
        zero_gap_s: the gap used for sightings in the same second. The default is so large that
            they never trigger a warning; set it to ``pad_s`` to enable those warnings.
    """

    max_speed_mps: float = 30.0
    min_distance_km: float = 3.0
    pad_s: int = 20
    zero_gap_s: int = 10_000_000

    def __post_init__(self) -> None:
        if self.max_speed_mps <= 0 or self.zero_gap_s <= 0:
            raise ValueError("max_speed_mps and zero_gap_s must be positive")
        if self.min_distance_km < 0 or self.pad_s < 0:
            raise ValueError("min_distance_km and pad_s must not be negative")


DEFAULT_RULE = DetectionRule()

"""A folder of Parquet tables: the camera log, the device files and the stored state."""

from pyspark.sql import DataFrame, SparkSession

from platetrace import schemas
from platetrace.operators import devices, state
from platetrace.session import configure


class Dataset:
    """The input tables in one folder, each stored at ``<folder>/<name>.parquet``.

    Opening a dataset applies :func:`platetrace.session.configure` to the session.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    @property
    def passages(self) -> DataFrame:
        """The camera log, one row per plate read, as raw text."""
        return self._read("passages", schemas.PASSAGES)

    @property
    def location_lines(self) -> DataFrame:
        """The numbered lines of the device location file."""
        return self._read("device_location_lines", schemas.FILE_LINES)

    @property
    def name_lines(self) -> DataFrame:
        """The numbered lines of the device name file."""
        return self._read("device_name_lines", schemas.FILE_LINES)

    @property
    def state_cells(self) -> DataFrame:
        """Each plate's last sighting before the start of the log, as key/value cells."""
        return self._read("plate_state", schemas.CELLS)

    @property
    def reviews(self) -> DataFrame:
        """Officers' verdicts on whether plates are cloned."""
        return self._read("plate_reviews", schemas.PLATE_REVIEWS)

    @property
    def locations(self) -> DataFrame:
        """``device_id, x, y``, one row per device with a known location."""
        return devices.device_locations(self.location_lines)

    @property
    def names(self) -> DataFrame:
        """``device_id, device_name``, one row per device with a known name."""
        return devices.device_names(self.name_lines)

    @property
    def last_seen(self) -> DataFrame:
        """``plate, pass_time, device_id`` parsed from the valid state cells."""
        return state.read_last_seen(self.state_cells)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

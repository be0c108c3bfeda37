"""Read a corpus of Parquet tables: documents, web pages, benchmark items and quality labels."""

from pyspark.sql import DataFrame, SparkSession

from platetrace.session import configure

# Spark's default of 10,000 rows per Arrow batch is too large when each row is a whole document.
_ARROW_BATCH_BYTES = "8m"


def configure_for_texts(spark: SparkSession) -> SparkSession:
    """Apply the library's session settings and limit the size of Arrow batches."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _ARROW_BATCH_BYTES)
    return configure(spark)


class Corpus:
    """Reader for the corpus tables stored at ``<folder>/<name>.parquet``.

    Creating an instance applies :func:`configure_for_texts` to the session.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure_for_texts(spark)
        self.folder = str(folder).rstrip("/")

    @property
    def documents(self) -> DataFrame:
        """Documents: ``doc_id, text, lang, source, n_chars``. ``source`` is the site of origin."""
        return self._read("documents")

    @property
    def pages(self) -> DataFrame:
        """Raw web pages: ``page_id, url, html``."""
        return self._read("pages")

    @property
    def benchmark(self) -> DataFrame:
        """Evaluation items that must not appear in training data: ``item_id, text``."""
        return self._read("benchmark")

    @property
    def labels(self) -> DataFrame:
        """Labels for a subset of documents: ``doc_id, quality`` (1 is high quality, 0 is low)."""
        return self._read("labels")

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table_name}.parquet")

"""Cache token ids by word, so that each worker encodes a frequent word only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from platetrace.llm.batches import as_lists
from platetrace.llm.words import Words

ID_LISTS = pa.list_(pa.int32())
_MAX_BYTES = 40 << 20


class PieceCache:
    """Per-worker cache from text pieces to token ids, backed by Arrow arrays.

    Above 40 MB the newer half is evicted, since frequent pieces tend to be cached first.
    """

    def __init__(self, spark: SparkSession) -> None:
        # Each worker reuses its own copy of a broadcast value across the tasks of a stage.
        self._per_worker = spark.sparkContext.broadcast({})

    def encode(
        self, pieces: Words, encode_misses: Callable[[pa.Array], pa.Array]
    ) -> pa.ListArray:
        """Return each text's token ids in order, calling ``encode_misses`` for uncached pieces."""
        cache = self._per_worker.value
        unique_pieces = pieces.vocabulary
        if not cache:
            cache.update(pieces=unique_pieces[:0], ids=pa.array([], ID_LISTS))
        if cache["pieces"].nbytes + cache["ids"].nbytes > _MAX_BYTES:
            cache.update(
                {name: values[: len(values) // 2] for name, values in cache.items()}
            )

        # It is cheaper to build the hash table on the small batch and probe with the large cache.
        matches = pc.index_in(cache["pieces"], unique_pieces)
        cache_indices = np.full(len(unique_pieces), -1)
        cache_indices[matches.drop_null()] = pc.indices_nonzero(matches.is_valid())
        misses = unique_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cache["pieces"]) + np.arange(len(misses))

        if len(misses):
            cache.update(
                pieces=pa.concat_arrays([cache["pieces"], misses]),
                ids=pa.concat_arrays([cache["ids"], encode_misses(misses)]),
            )
        ids = cache["ids"].take(cache_indices).take(pieces.ids)
        return as_lists(ids.flatten(), pieces.totals(ids.value_lengths()))

"""Read and write token ids as flat binary shards with Elias-Fano encoded document offsets.

Each shard contains, in order:

1. the concatenated token ids of its documents, as little-endian unsigned 16-bit or 32-bit integers;
2. the document offsets into that array, Elias-Fano encoded;
3. the document ids as deltas from the first id, Elias-Fano encoded;
4. a footer with the sizes of these three sections, the first document id and the token id width.
"""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from platetrace.folders import Folder
from platetrace.llm.batches import as_lists, iter_slices
from platetrace.llm.columns import text_or_empty
from platetrace.llm.elias_fano import SortedSequence, pack_sorted
from platetrace.llm.piece_cache import ID_LISTS, PieceCache
from platetrace.llm.task_files import (
    FILES,
    MANIFEST,
    commit_files,
    open_file,
    stage_file,
)
from platetrace.llm.words import split_words
from platetrace.scale.parallelism import shuffle_partitions

_MAGIC = b"TOKENS01"
_FOOTER = "<QQQqB8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER)
_MANIFEST_SCHEMA = "file string, n_docs bigint, n_tokens bigint, index_bytes bigint"
_WORD_SEPARATOR = "\x01"
_WORD_BATCH_SIZE = 256
_MAX_SHARD_DOCS = 1 << 20
_READ_BATCH_DOCS = 4096
_READ_BATCH_TOKENS = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
    by_words: bool = False,
    shard_tokens: int = 1 << 28,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and write the token ids in ascending ``doc_id`` order.

    Returns ``file, n_docs, n_tokens, index_bytes`` per shard. File names sort in the same order.
    A null or empty text is encoded as just ``end_id``. All rows are written, including duplicates:
    ties on ``doc_id`` are broken by a hash of the text, and null ids sort last. Empty input
    produces no shards.

    Args:
        folder: a new folder on storage shared by all executors.
        tokenizer_file: a ``tokenizers`` JSON file. Truncation and padding are disabled.
        by_words: encode each distinct word once, which is several times faster. This gives the same
            token ids only if the tokenizer splits on whitespace and discards it.
        shard_tokens: target tokens per shard. A shard is closed after the document that reaches it.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    writer = _ShardWriter(
        folder=target.qualified,
        definition=tokenizer_json,
        width=2 if max_token_id < 1 << 16 else 4,
        end_id=end_id,
        shard_tokens=shard_tokens,
        words=PieceCache(spark) if by_words else None,
    )
    sort_keys = (F.col("doc_id").asc_nulls_last(), F.col("tie_break"))
    sorted_docs = (
        docs.select(
            F.col(doc_id).cast("bigint").alias("doc_id"),
            text_or_empty(text).alias("text"),
        )
        .withColumn("tie_break", F.xxhash64("text"))
        .repartitionByRange(shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return commit_files(sorted_docs.mapInArrow(writer.write, _MANIFEST_SCHEMA), target)


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read token shards into one ``doc_id, start, n_tokens, token_ids`` row per document.

    ``start`` is the global token offset across shards. ``token_ids`` is an array or, if ``packed``,
    a binary value of little-endian unsigned 32-bit integers.
    """
    source = Folder(spark, folder)
    if not source.has(f"{FILES}/_SUCCESS"):
        raise FileNotFoundError(f"{folder} holds no finished set of token files")
    # This unpartitioned window runs over one row per shard, not one per document.
    shard_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    token_ids_type = "binary" if packed else "array<int>"
    output_schema = (
        f"doc_id bigint, start bigint, n_tokens bigint, token_ids {token_ids_type}"
    )
    return (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(source / MANIFEST)
        .select("file", shard_offset.alias("first_token"))
        .repartition(shuffle_partitions(spark))
        .mapInArrow(
            partial(_read_shards, f"{source.qualified}/{FILES}", packed), output_schema
        )
    )


class TokenShard:
    """Random-access reader for the documents in an open shard, for data loaders and Spark."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer = file.read_at(_FOOTER_BYTES, max(file.size() - _FOOTER_BYTES, 0))
        if len(footer) < _FOOTER_BYTES or not footer.endswith(_MAGIC):
            raise ValueError("not a complete token shard")
        tokens_size, offsets_size, doc_ids_size, self._first_doc_id, self._width, _ = (
            struct.unpack(_FOOTER, footer)
        )
        self._file = file
        self._bounds = SortedSequence(file.read_at(offsets_size, tokens_size))
        self._doc_ids = SortedSequence(
            file.read_at(doc_ids_size, tokens_size + offsets_size)
        )

    def __len__(self) -> int:
        return len(self._bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at zero-based ``index`` in the shard."""
        return self.tokens(*self.offsets(index, index + 1))

    def offsets(self, start: int, stop: int) -> np.ndarray:
        """Return the start offsets of documents ``[start, stop)`` and the last one's end offset."""
        return self._bounds.select(np.arange(start, stop + 1)).astype(np.int64)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the slice ``[start, stop)`` of the concatenated token ids."""
        packed = self._file.read_at((stop - start) * self._width, start * self._width)
        return np.frombuffer(packed, f"<u{self._width}")

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        """Return the document ids at positions ``[start, stop)``."""
        deltas = self._doc_ids.select(np.arange(start, min(stop, len(self._doc_ids))))
        non_null_ids = pa.array(deltas.view(np.int64) + self._first_doc_id)
        return pa.concat_arrays(
            [non_null_ids, pa.nulls(stop - start - len(non_null_ids), pa.int64())]
        )


@dataclass(frozen=True)
class _ShardWriter:
    folder: str
    definition: str
    width: int
    end_id: int
    shard_tokens: int
    words: PieceCache | None

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = self._encoded(batches)
        for shard_index, first_row in enumerate(rows):
            name, stream = stage_file(self.folder, shard_index, ".tokens")
            doc_ids, offsets = [], [0]
            with stream:
                for doc_id, ids in chain([first_row], rows):
                    stream.write(
                        np.append(ids, self.end_id).astype(f"<u{self.width}").tobytes()
                    )
                    offsets.append(offsets[-1] + len(ids) + 1)
                    doc_ids.append(doc_id)
                    if (
                        offsets[-1] >= self.shard_tokens
                        or len(doc_ids) == _MAX_SHARD_DOCS
                    ):
                        break
                index_bytes = stream.write(
                    _serialize_index(offsets, doc_ids, self.width)
                )
            sizes = {
                "n_docs": len(doc_ids),
                "n_tokens": offsets[-1],
                "index_bytes": index_bytes,
            }
            yield pa.RecordBatch.from_pylist([{"file": name, **sizes}])

    def _encoded(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int | None, pa.Array]]:
        # Default to single-threaded tokenization, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(texts: pa.Array) -> pa.ListArray:
            if self.words is None:
                return _encode_texts(tokenizer, texts.to_pylist())
            return self.words.encode(
                split_words(texts), partial(_encode_words, tokenizer)
            )

        for batch in batches:
            ids = (
                tokens.values
                for texts in iter_slices(batch["text"])
                for tokens in encode(texts)
            )
            yield from zip(batch["doc_id"].to_pylist(), ids, strict=True)


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], ID_LISTS)


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    texts = words.to_numpy(zero_copy_only=False).tolist()
    batches = (
        texts[n : n + _WORD_BATCH_SIZE] for n in range(0, len(texts), _WORD_BATCH_SIZE)
    )
    return pa.concat_arrays([_encode_word_batch(tokenizer, batch) for batch in batches])


def _encode_word_batch(tokenizer: Tokenizer, words: list[str]) -> pa.ListArray:
    """Encode words as one delimited string, which is faster than encoding them separately."""
    separator, joined = _encode_texts(
        tokenizer, [_WORD_SEPARATOR, f" {_WORD_SEPARATOR} ".join([*words, ""])]
    )
    is_separator = np.isin(joined.values, separator.values)
    if len(separator) != 1 or is_separator.sum() != len(words):
        return _encode_texts(tokenizer, words)
    sizes = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
    return as_lists(joined.values.filter(~is_separator), sizes)


def _serialize_index(
    offsets: list[int], doc_ids: list[int | None], width: int
) -> bytes:
    non_null_ids = np.array(
        [doc_id for doc_id in doc_ids if doc_id is not None], np.int64
    )
    first_doc_id = int(non_null_ids[0]) if len(non_null_ids) else 0
    sections = pack_sorted(np.array(offsets)), pack_sorted(
        (non_null_ids - first_doc_id).view(np.uint64)
    )
    footer = struct.pack(
        _FOOTER, offsets[-1] * width, *map(len, sections), first_doc_id, width, _MAGIC
    )
    return b"".join(sections) + footer


def _read_shards(
    folder: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{folder}/{entry['file']}") as file:
            shard, doc_index = TokenShard(file), 0
            while doc_index < len(shard):
                offsets = shard.offsets(
                    doc_index, min(doc_index + _READ_BATCH_DOCS, len(shard))
                )
                offsets = offsets[
                    : np.searchsorted(offsets, offsets[0] + _READ_BATCH_TOKENS) + 1
                ]
                sizes = np.diff(offsets)
                ids = shard.tokens(offsets[0], offsets[-1]).astype("<i4")
                columns = {
                    "doc_id": shard.doc_ids(doc_index, doc_index + len(sizes)),
                    "start": entry["first_token"] + offsets[:-1],
                    "n_tokens": sizes,
                    "token_ids": (_as_bytes if packed else as_lists)(ids, sizes),
                }
                yield pa.record_batch(columns)
                doc_index += len(sizes)


def _as_bytes(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.array(
        [tokens.tobytes() for tokens in np.split(ids, np.cumsum(sizes[:-1]))],
        pa.binary(),
    )

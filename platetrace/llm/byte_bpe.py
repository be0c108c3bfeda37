"""Byte-level byte-pair encoding (BPE), with long texts pre-tokenised in overlapping chunks."""

import base64
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platetrace.llm.batches import as_lists, as_struct, map_slices
from platetrace.llm.columns import text_or_empty, unique_column_name
from platetrace.llm.merges import MergeTable
from platetrace.llm.piece_cache import PieceCache
from platetrace.llm.words import Words

# Matches contractions, runs of letters, digits or symbols (optional leading space), and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A chunk boundary can truncate the last pre-token and also split it, e.g. 'll into ' and l.
_UNSTABLE_TAIL_PIECES = 2


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks, which also serve as token ids, and the pre-tokenisation pattern.

    The pattern must match at every position and must not use lookbehind. Its character classes
    follow the Unicode version of the installed ``regex`` package.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def tokens(self) -> pa.Array:
        """Return the token bytes indexed by id, with null for unused ids."""
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
    round_trip: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column. Special token names are encoded as ordinary text.

    Texts that fit in one chunk are encoded without a shuffle. Longer texts are deduplicated and
    their chunks are distributed across tasks, pre-tokenised and reassembled. The ids never depend
    on the chunk sizes. Null or empty text yields no ids, and duplicate rows are preserved.

    With ``round_trip``, also add ``decoded`` as :func:`decode` does, but in the same worker.
    """
    if not 0 <= overlap_chars <= chunk_chars or chunk_chars < 1:
        raise ValueError("chunks must not be empty or shorter than their overlap")
    merges = MergeTable(vocabulary.ranks)
    cache = PieceCache(docs.sparkSession)
    encoder = _Encoder(vocabulary.pattern, chunk_chars, merges, cache)
    content = text_or_empty(text)
    is_long = F.length(content) > chunk_chars
    tokens = vocabulary.tokens() if round_trip else None

    def encode_column(
        encode_fn: Callable[[pa.Array], pa.ListArray], column: Column
    ) -> Column:
        def encode_batch(batch: pa.Array) -> pa.StructArray:
            token_ids = encode_fn(batch)
            decoded = (
                _concatenate(tokens, token_ids)
                if round_trip
                else pa.nulls(len(token_ids), "binary")
            )
            return as_struct(token_ids=token_ids, decoded=decoded)

        return map_slices(
            encode_batch, column, "token_ids array<int>, decoded binary", pinned=True
        )

    digest_col = unique_column_name(docs, "digest")
    encoded_col = unique_column_name(docs, "ids")
    long_docs = docs.filter(is_long).withColumn(
        digest_col, F.unhex(F.sha2(content, 256))
    )
    base_chunks = F.regexp_extract_all(content, F.lit(f"(?s).{{1,{chunk_chars}}}+"), 0)
    overlapping_chunks = F.zip_with(
        "cores",
        F.slice("cores", 2, F.size("cores")),
        lambda chunk, next_chunk: F.concat_ws(
            "", chunk, F.left(next_chunk, F.lit(overlap_chars))
        ),
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("number", "chunk", "lengths")))
    long_encoded_df = (
        long_docs.select(digest_col, base_chunks.alias("cores"))
        .select(digest_col, F.posexplode(overlapping_chunks).alias("number", "chunk"))
        .distinct()
        .withColumn(
            "lengths", map_slices(encoder.piece_lengths, F.col("chunk"), "binary")
        )
        .groupBy(digest_col)
        .agg(sorted_chunks.alias("chunks"))
        .select(
            digest_col,
            encode_column(encoder.encode_chunks, F.col("chunks")).alias(encoded_col),
        )
    )
    short_encoded_df = docs.filter(~is_long).withColumn(
        encoded_col, encode_column(encoder.encode_texts, content)
    )
    encoded_df = short_encoded_df.union(
        long_docs.join(long_encoded_df, digest_col).drop(digest_col)
    )
    output_cols = ("token_ids", "decoded") if round_trip else ("token_ids",)
    return encoded_df.withColumns(
        {name: F.col(encoded_col)[name] for name in output_cols}
    ).drop(encoded_col)


def decode(df: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids") -> DataFrame:
    """Add a ``decoded`` column of concatenated token bytes, which may end mid-character.

    The result is null if the id array is null or contains a null or out-of-vocabulary id.
    """
    concatenate = partial(_concatenate, vocabulary.tokens())
    return df.withColumn("decoded", map_slices(concatenate, F.col(ids), "binary"))


def _concatenate(tokens: pa.Array, lists: pa.ListArray) -> pa.Array:
    flat_ids = lists.flatten()
    in_range = pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(tokens)))
    token_bytes = tokens.take(pc.if_else(in_range, flat_ids, None))
    decoded = pc.binary_join(
        as_lists(token_bytes, lists.value_lengths().fill_null(0)), b""
    )
    return pc.if_else(lists.is_valid(), decoded, None)


@dataclass(frozen=True)
class _Encoder:
    pattern: str
    chunk_chars: int
    merges: MergeTable
    cache: PieceCache

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        pretokenize = regex.compile(self.pattern).findall
        return self._encode(map(pretokenize, texts.to_pylist()))

    def piece_lengths(self, chunks: pa.Array) -> pa.Array:
        pretokenize = regex.compile(self.pattern).findall
        lengths = (
            array("i", map(len, pretokenize(chunk))).tobytes()
            for chunk in chunks.to_pylist()
        )
        return pa.array(lengths, pa.binary())

    def encode_chunks(self, documents: pa.ListArray) -> pa.ListArray:
        ids_by_chunk = self._encode(
            pieces for chunks in documents for pieces in self._stitch(chunks.as_py())
        )
        doc_offsets = np.append(0, np.cumsum(documents.value_lengths()))
        return pa.ListArray.from_arrays(
            ids_by_chunk.offsets.take(doc_offsets), ids_by_chunk.values
        )

    def _stitch(self, chunks: list[dict]) -> Iterator[list[str]]:
        """Yield, per chunk, the pre-tokens that a sequential scan of the full text would produce.

        A chunk may start inside a pre-token, but it agrees with the sequential scan from their
        first shared boundary onwards. If the overlap is too short to reach such a boundary, the
        sequential scan continues until it finds one.
        """
        pattern = regex.compile(self.pattern)
        text = "".join(chunk["chunk"][: self.chunk_chars] for chunk in chunks)
        bounds = [0]
        for chunk in chunks:
            chunk_start = chunk["number"] * self.chunk_chars
            candidate_bounds = list(
                accumulate(array("i", chunk["lengths"]), initial=chunk_start)
            )
            if candidate_bounds[-1] < len(text):
                del candidate_bounds[-_UNSTABLE_TAIL_PIECES:]
            bounds = bounds[-1:]
            while (index := bisect_left(candidate_bounds, bounds[-1])) < len(
                candidate_bounds
            ):
                if candidate_bounds[index] == bounds[-1]:
                    bounds += candidate_bounds[index + 1 :]
                    break
                bounds.append(pattern.match(text, bounds[-1]).end())
            yield [text[start:end] for start, end in pairwise(bounds)]

    def _encode(self, pieces: Iterable[list[str]]) -> pa.ListArray:
        return self.cache.encode(Words.of(pieces), self.merges.encode)

"""Detect benchmark contamination by n-gram overlap, to keep test data out of training data."""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platetrace.llm.batches import as_lists, as_struct, map_slices
from platetrace.llm.columns import text_or_empty, unique_column_name
from platetrace.llm.words import Words, assign_ngram_ids, split_words
from platetrace.llm.wu_manber import PatternSet
from platetrace.scale.scratch import materialize

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_MATCH_SCHEMA = "n_words bigint, positions array<int>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window_words: int = 13,
    min_hit_percent: int = 5,
    part_bytes: int = 16 << 20,
) -> DataFrame:
    """Add the columns ``n_words, n_hit, hit_positions, item_ids, contaminated``.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. Benchmark
    items are split into n-grams of ``window_words`` words; a shorter item is a single n-gram. Each
    document word in a matching n-gram is a hit, and ``hit_positions`` lists their 0-based indices.
    ``item_ids`` lists the matched items as sorted strings. A row is contaminated if it has hits
    and they make up at least ``min_hit_percent`` of its words.

    Null or empty text in either table has no words. Rows are evaluated independently, so duplicates
    get identical results. Item ids are deduplicated, and an item with a null id produces hits but
    is not listed. An empty benchmark produces no hits.

    Args:
        benchmark: Benchmark items with columns ``item_id, text``.
        part_bytes: Maximum bytes of benchmark text, excluding the largest item, to index and send
            to the tasks at once. A benchmark within this limit needs one scan of the documents and
            no shuffle. Each additional partition needs another scan, whose hits are joined back.
    """
    content = text_or_empty(text)

    def find_matches(items_df: DataFrame) -> Column:
        return map_slices(
            _WindowIndex(items_df.toArrow(), window_words).find, content, _MATCH_SCHEMA
        )

    first_part, *extra_parts = _partition_benchmark(benchmark, part_bytes)
    matches = find_matches(first_part)
    positions = matches["positions"]
    item_ids = matches["item_ids"]
    digest_col = unique_column_name(docs, "digest")
    extra_hits_col = unique_column_name(docs, "more")
    if extra_parts:
        keyed_df = docs.withColumn(digest_col, F.unhex(F.sha2(content, 256)))
        hits_df = _merge_hits(
            [
                _materialize_hits(keyed_df, digest_col, find_matches(part))
                for part in extra_parts
            ]
        )
        docs = keyed_df.join(
            hits_df.toDF(digest_col, extra_hits_col), digest_col, "left"
        )
        positions = _union_arrays(positions, F.col(extra_hits_col)["positions"])
        item_ids = _union_arrays(item_ids, F.col(extra_hits_col)["item_ids"])

    n_hit = F.size(positions).cast("bigint")
    output_cols = {
        "n_words": matches["n_words"],
        "n_hit": n_hit,
        "hit_positions": F.sort_array(positions),
        "item_ids": F.sort_array(F.array_distinct(F.array_compact(item_ids))),
        "contaminated": (n_hit > 0)
        & (100 * n_hit >= min_hit_percent * matches["n_words"]),
    }
    return docs.withColumns(output_cols).drop(digest_col, extra_hits_col)


class _WindowIndex:
    """Index from n-grams to benchmark items, with one pattern set per n-gram length.

    Separate sets stop a one-word item from reducing the Wu-Manber shift to 1 for all n-grams.
    """

    def __init__(self, items: pa.Table, window_words: int) -> None:
        words = _tokenize(items["text"].combine_chunks())
        self._item_ids = items["item_id"].combine_chunks()
        self._vocabulary = words.vocabulary
        self._sets: list[tuple[PatternSet, pa.ListArray]] = []
        ngram_lengths = np.repeat(
            np.minimum(words.counts(), window_words), words.counts()
        )
        is_valid_start = words.words_left() >= ngram_lengths
        for length in np.unique(ngram_lengths).tolist():
            starts = np.flatnonzero(is_valid_start & (ngram_lengths == length))
            ngram_ids = assign_ngram_ids(words.ids, starts, length)
            starts = starts[np.argsort(ngram_ids)]
            counts = np.bincount(ngram_ids)
            patterns = PatternSet(words.ids, starts[np.cumsum(counts) - 1], length)
            self._sets.append(
                (patterns, as_lists(words.text_of(starts).astype(np.int32), counts))
            )

    def find(self, texts: pa.Array) -> pa.StructArray:
        words = _tokenize(texts)
        vocab_mapping = pc.index_in(words.vocabulary, self._vocabulary).fill_null(
            len(self._vocabulary)
        )
        word_ids = vocab_mapping.to_numpy()[words.ids]
        hit_mask = np.zeros(len(word_ids), bool)
        item_ids: list[list[str]] = [[] for _ in range(len(texts))]
        for patterns, items_by_pattern in self._sets:
            starts, pattern_ids = patterns.search(word_ids)
            doc_indices = words.text_of(starts)
            within_doc = starts + patterns.length <= words.bounds[doc_indices + 1]
            for offset in range(patterns.length):
                hit_mask[starts[within_doc] + offset] = True
            matches = pa.table(
                {"holder": doc_indices[within_doc], "row": pattern_ids[within_doc]}
            )
            matches_by_doc = matches.group_by("holder").aggregate([("row", "distinct")])
            for doc_index, doc_pattern_ids in zip(
                matches_by_doc["holder"].to_numpy(), matches_by_doc["row_distinct"]
            ):
                item_indices = (
                    items_by_pattern.take(doc_pattern_ids.values).flatten().unique()
                )
                item_ids[doc_index] += self._item_ids.take(item_indices).to_pylist()
        positions = np.flatnonzero(hit_mask)
        positions -= words.bounds[words.text_of(positions)]
        return as_struct(
            n_words=words.counts(),
            positions=as_lists(positions.astype(np.int32), words.totals(hit_mask)),
            item_ids=pa.array(item_ids, pa.list_(pa.string())),
        )


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), _SEPARATORS)


def _partition_benchmark(benchmark: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Hash-partition the items, adding partitions until each one is within the size limit."""
    item_id = F.col("item_id").cast("string")
    items_df = benchmark.select(item_id, text_or_empty("text").alias("text")).distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    num_partitions = 1
    while True:
        partition_id = F.pmod(F.xxhash64("item_id", "text"), num_partitions)
        sizes_df = items_df.groupBy(partition_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("size")
        )
        max_size = sizes_df.agg(F.max("size")).first()[0] or 0
        if max_size <= part_bytes:
            return [items_df.filter(partition_id == i) for i in range(num_partitions)]
        num_partitions = math.ceil(num_partitions * max_size / part_bytes)


def _materialize_hits(docs: DataFrame, digest_col: str, matches: Column) -> DataFrame:
    matches_df = docs.select(
        F.col(digest_col).alias("digest"), F.inline(F.array(matches))
    )
    return materialize(
        matches_df.filter(F.size("positions") > 0).distinct(), "benchmark-hits"
    )


def _merge_hits(hit_dfs: list[DataFrame]) -> DataFrame:
    agg_exprs = (
        F.flatten(F.collect_list(name)).alias(name)
        for name in ("positions", "item_ids")
    )
    merged_df = (
        reduce(DataFrame.unionByName, hit_dfs)
        .groupBy("digest")
        .agg(F.struct(*agg_exprs))
    )
    return materialize(merged_df.toDF("digest", "hits"), "benchmark-hits")


def _union_arrays(left: Column, right: Column) -> Column:
    return F.array_union(left, F.coalesce(right, F.array()))

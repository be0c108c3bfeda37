"""Remove boilerplate, defined as lines that appear on many distinct sites."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platetrace.llm.columns import bind, row_key, unique_column_name
from platetrace.scale.scratch import materialize

# A HyperLogLog estimate with m registers has a relative standard error of 1.04 / sqrt(m).
_HLL_ERROR_FACTOR = 1.04
_MARGIN_STD_ERRORS = 8
_ARTICLE_PERCENT = 90
_DOC_COLUMNS = ("row_key", "doc_id", "all_chars")


def hash_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", site: str = "source"
) -> DataFrame:
    """Materialize one row per non-blank line with its ``number, line_hash, chars`` and ``site``.

    Lines are split on line feeds and trimmed of spaces, tabs and carriage returns before hashing.
    Each row also has its document's ``row_key, doc_id, all_chars``; line feeds are not counted.
    """
    all_chars = F.length(F.replace(text, F.lit("\n"))).cast("bigint")
    # Select the document columns before exploding to avoid recomputing them for each line.
    texts = docs.select(
        row_key(doc_id, text), doc_id, all_chars, F.col(site).cast("string"), text
    )
    line_structs = F.transform(
        F.split("text", "\n"),
        lambda line, line_number: F.struct(
            line_number, _line_hash(line), F.length(line)
        ),
    )
    lines = texts.toDF(*_DOC_COLUMNS, "site", "text").select(
        *_DOC_COLUMNS,
        "site",
        F.inline(line_structs).alias("number", "line_hash", "chars"),
    )
    return materialize(lines.dropna(subset="line_hash"), "lines")


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int = 5, sketch_bits: int = 10
) -> DataFrame:
    """Return ``line_hash, n_sites, exact`` for lines that appear on at least ``min_sites`` sites.

    ``lines`` is the output of :func:`hash_lines`. Distinct sites are estimated by merging per-task
    HyperLogLog sketches of ``2 ** sketch_bits`` registers, so a line on every page costs one row
    per task. Estimates within eight standard errors of the threshold are replaced by exact counts
    and flagged ``exact``. Null sites are ignored, and duplicates within a site count once.
    """
    line_sites = lines.select("line_hash", "site").dropna()
    error_margin = (
        min_sites * _MARGIN_STD_ERRORS * _HLL_ERROR_FACTOR / math.sqrt(1 << sketch_bits)
    )
    sketch = F.hll_sketch_agg(F.xxhash64("site"), sketch_bits)
    site_counts = line_sites.groupBy("line_hash").agg(
        F.hll_sketch_estimate(sketch).alias("n_sites")
    )
    site_counts = materialize(
        site_counts.filter(F.col("n_sites") >= min_sites - error_margin), "line-spread"
    )

    is_above_margin = F.col("n_sites") > min_sites + error_margin
    exact_counts = (
        line_sites.join(site_counts.filter(~is_above_margin), "line_hash", "left_semi")
        .groupBy("line_hash")
        .agg(F.count_distinct("site").alias("n_sites"))
        .filter(F.col("n_sites") >= min_sites)
    )
    approx_counts = site_counts.filter(is_above_margin).withColumn(
        "exact", F.lit(False)
    )
    return materialize(
        approx_counts.union(exact_counts.withColumn("exact", F.lit(True))),
        "boilerplate",
    )


def remove_boilerplate(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    site: str = "source",
    min_sites: int = 5,
    min_article_chars: int | None = 100,
) -> DataFrame:
    """Remove lines that :func:`find_boilerplate_lines` finds in ``docs``; add ``n_removed_lines``.

    Shared lines that make up at least 90% of a text's line characters, and at least
    ``min_article_chars``, are treated as a syndicated article. Among documents that would lose the
    same article, the one with the lowest id is left intact so that the corpus keeps one copy. Null
    ids sort last, and the text hash breaks ties. ``min_article_chars=None`` disables this exemption.

    All rows are preserved, including those with a null id, and duplicate rows get equal results.
    Blank and non-boilerplate lines are unchanged. A null text stays null, and a text that loses all
    its lines becomes empty. Lines are shuffled only as hashes and numbers; each full text is read
    twice and shuffled at most once.
    """
    join_key = unique_column_name(docs, "row_key")
    line_numbers_col = unique_column_name(docs, "cuts")
    hashed_lines = hash_lines(docs, doc_id, text, site)
    removals = _find_lines_to_remove(
        hashed_lines, find_boilerplate_lines(hashed_lines, min_sites)
    )
    if min_article_chars is not None:
        removals = removals.join(
            _select_canonical_docs(removals, min_article_chars), "row_key", "left_anti"
        )

    lines = F.split(text, "\n")
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), F.col(line_numbers_col)
    )
    retained_lines = bind(
        lines, lambda doc_lines: F.transform(retained_indices, lambda i: doc_lines[i])
    )
    cleaned_text = F.when(F.col(line_numbers_col).isNull(), F.col(text)).otherwise(
        F.array_join(retained_lines, "\n")
    )
    n_removed = F.coalesce(F.array_size(line_numbers_col), F.lit(0)).cast("bigint")
    return (
        docs.withColumn(join_key, row_key(doc_id, text))
        .join(
            removals.select("row_key", "numbers").toDF(join_key, line_numbers_col),
            join_key,
            "left",
        )
        .withColumns({text: cleaned_text, "n_removed_lines": n_removed})
        .drop(join_key, line_numbers_col)
    )


def _find_lines_to_remove(lines: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """Aggregate each document's boilerplate into line ``numbers``, a ``passage`` hash and size."""
    lines_by_doc = (
        lines.join(boilerplate, "line_hash", "left_semi")
        .withColumn(
            "line", F.struct("number", "chars", F.xxhash64("line_hash").alias("hash"))
        )
        .groupBy(*_DOC_COLUMNS)
        .agg(F.sort_array(F.collect_set("line")).alias("lines"))
    )
    n_chars = F.aggregate(
        "lines.chars", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    removals = lines_by_doc.select(
        *_DOC_COLUMNS,
        F.col("lines.number").alias("numbers"),
        F.xxhash64("lines.hash").alias("passage"),
        n_chars.alias("chars"),
    )
    return materialize(removals, "line-cuts")


def _select_canonical_docs(removals: DataFrame, min_article_chars: int) -> DataFrame:
    """Return one canonical ``row_key`` per passage that makes up nearly all of a document."""
    is_mostly_shared = 100 * F.col("chars") >= _ARTICLE_PERCENT * F.col("all_chars")
    canonical_doc = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    articles = removals.filter(is_mostly_shared & (F.col("chars") >= min_article_chars))
    return articles.groupBy("passage").agg(canonical_doc["row_key"].alias("row_key"))


def _line_hash(line: Column) -> Column:
    """Hash a trimmed line to 128 bits, as 64 would collide on a large crawl. Null if blank."""
    trimmed = F.btrim(line, F.lit(" \t\r"))
    return F.when(trimmed != "", F.unhex(F.md5(trimmed)))

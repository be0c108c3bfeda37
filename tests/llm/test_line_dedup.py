"""Tests for line-level deduplication of cross-site boilerplate."""

from platetrace.llm.line_dedup import (
    find_boilerplate_lines,
    hash_lines,
    remove_boilerplate,
)
from tests.comparison import collect_sorted
from tests.llm import corpora

SCHEMA = "doc_id bigint, text string, source string"


def test_boilerplate_threshold_counts_distinct_sites(spark):
    rows = [
        (n, f"own {n}\n\n five sites\r\nfour sites\nfive sites", f"s{n}")
        for n in range(4)
    ]
    rows += [(4, "five sites", "s4"), (5, "four sites\n\n", None), (6, None, "s6")]
    rows += [(7, "one site\none site", "s0")] * 6 + [
        (None, "five sites\nnameless", None)
    ]
    docs = corpora.with_colliding_columns(spark.createDataFrame(rows, SCHEMA))

    cleaned = remove_boilerplate(docs, min_sites=5)

    assert collect_sorted(cleaned.select("doc_id", "text", "n_removed_lines")) == [
        (None, "nameless", 1),
        *[(n, f"own {n}\n\nfour sites", 2) for n in range(4)],
        (4, "", 1),
        (5, "four sites\n\n", 0),
        (6, None, 0),
        *[(7, "one site\none site", 0)] * 6,
    ]
    corpora.assert_colliding_columns_preserved(cleaned)


def test_keeps_one_copy_of_syndicated_article(spark):
    standalone_article, prefixed_article = (
        f"{corpora.random_text(20, n)}\n\n{corpora.random_text(20, n + 2)}"
        for n in range(2)
    )
    rows = [(n, standalone_article, f"s{n}") for n in (None, 1, 1, 2, 3, 4)]
    rows += [(10 + n, f"From site {n}\n{prefixed_article}", f"s{n}") for n in range(5)]
    rows += [(0, f"{corpora.random_text(20, 9)}\n{standalone_article}", "quoting")]
    docs = spark.createDataFrame(rows, SCHEMA)

    cleaned = remove_boilerplate(docs)

    assert collect_sorted(cleaned.select("doc_id", "text", "n_removed_lines")) == [
        (None, "", 2),
        (0, f"{corpora.random_text(20, 9)}\n", 2),
        *[(1, standalone_article, 0)] * 2,
        *[(n, "", 2) for n in (2, 3, 4)],
        (10, f"From site 0\n{prefixed_article}", 0),
        *[(10 + n, f"From site {n}\n", 2) for n in range(1, 5)],
    ]
    without_article_exemption = remove_boilerplate(docs, min_article_chars=None)
    assert collect_sorted(
        without_article_exemption.select("n_removed_lines").distinct()
    ) == [(2,)]


def test_article_exemption_requires_100_chars_and_90_percent_of_text(spark):
    cases = [("a" * 99, 0), ("b" * 100, 0), ("c" * 180, 20), ("d" * 179, 20)]
    rows = [
        (
            10 * case + n,
            f"{shared_line}\n{str(10 * case + n).ljust(unique_length, '.')[:unique_length]}",
            f"s{n}",
        )
        for case, (shared_line, unique_length) in enumerate(cases)
        for n in range(5)
    ]

    cleaned = remove_boilerplate(spark.createDataFrame(rows, SCHEMA))

    assert collect_sorted(cleaned.filter("n_removed_lines = 0").select("doc_id")) == [
        (10,),
        (20,),
    ]


def test_lines_near_threshold_are_counted_exactly(spark):
    site_counts = [50, *range(990, 1011), 3000]
    rows = [
        (n, "\n".join(f"on {k}" for k in site_counts if n < k), f"s{n}")
        for n in range(3000)
    ]
    lines = hash_lines(spark.createDataFrame(rows, SCHEMA))

    boilerplate = collect_sorted(
        find_boilerplate_lines(lines, min_sites=1000, sketch_bits=8)
    )

    assert sorted(n_sites for _, n_sites, is_exact in boilerplate if is_exact) == list(
        range(1000, 1011)
    )
    assert [
        2400 < n_sites < 3600 for _, n_sites, is_exact in boilerplate if not is_exact
    ] == [True]


def test_removes_all_boilerplate_from_very_long_document(spark):
    unique_lines = [f"line {n}" for n in range(100_000)]
    rows = [(0, "\nshared\n".join(unique_lines), "a"), (1, "shared", "b")]

    cleaned = remove_boilerplate(spark.createDataFrame(rows, SCHEMA), min_sites=2)

    assert collect_sorted(cleaned.select("text")) == [("",), ("\n".join(unique_lines),)]

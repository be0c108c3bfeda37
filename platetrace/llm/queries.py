"""Queries that run each operator on a full corpus table and reduce large outputs to digests."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platetrace.llm import byte_bpe, language, pii, token_files, warc
from platetrace.llm.corpus import Corpus
from platetrace.llm.decontamination import find_contamination
from platetrace.llm.html_text import extract_main_text
from platetrace.llm.line_dedup import remove_boilerplate
from platetrace.llm.pii_examples import generate_synthetic_examples
from platetrace.llm.quality import score_quality
from platetrace.llm.simhash import find_near_duplicate_groups
from platetrace.llm.task_files import FILES
from platetrace.scale.scratch import new_scratch_path

BYTE_BPE_FILE = "byte_bpe_50k.tiktoken"
WORD_BPE_FILE = "word_bpe_49k.json"
_END_OF_DOCUMENT_ID = 1
_FOLDS = 5


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from language model training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), _FOLDS).eqNullSafe(0)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and summarize the matched items."""
    corpus = Corpus(spark, data_dir)
    return find_contamination(corpus.documents, corpus.benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count(F.col("item_ids")).alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those flagged ``certain``."""

    def serialize_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            return F.concat_ws(":", span["kind"], span["start"], span["end"])

        return F.array_join(F.transform(spans, format_span), ",")

    def count_spans(kind: str) -> Column:
        return _count(F.filter(certain_spans, lambda span: span["kind"] == kind)).alias(
            f"n_{kind}"
        )

    documents = Corpus(spark, data_dir).documents
    certain_spans = F.filter("spans", lambda span: span["certain"])
    return pii.find_personal_data(
        documents, pii.fit_detector(generate_synthetic_examples(spark))
    ).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` documents."""
    documents = Corpus(spark, data_dir).documents
    model = language.fit_language_model(documents.filter(~is_held_out()))
    return language.identify_language(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive every page as a WARC record, then read and verify the archives."""
    folder = out_dir or new_scratch_path(spark, "warc")
    warc.write_warc(Corpus(spark, data_dir).pages, folder)
    return warc.read_warc(spark, f"{folder}/{FILES}").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.from_file(
        tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    )
    encoded = byte_bpe.encode(
        Corpus(spark, data_dir).documents, vocabulary, round_trip=True
    )
    serialized_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        _count(F.col("token_ids")).alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(Corpus(spark, data_dir).documents)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def token_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as binary token shards and read back each document's offset and checksum."""
    folder = out_dir or new_scratch_path(spark, "token-shards")
    token_files.write_token_files(
        Corpus(spark, data_dir).documents,
        folder,
        tokenizer_path(WORD_BPE_FILE, tokenizer_dir),
        _END_OF_DOCUMENT_ID,
        by_words=True,
    )
    return token_files.read_token_files(spark, folder, packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources, keeping one copy of each duplicated article."""
    cleaned = remove_boilerplate(Corpus(spark, data_dir).documents)
    return cleaned.select("doc_id", "text", "n_removed_lines")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and isolation forest."""
    corpus = Corpus(spark, data_dir)
    return score_quality(corpus.documents, corpus.labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "anomaly_score",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = extract_main_text(Corpus(spark, data_dir).pages)
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def _count(values: Column) -> Column:
    return F.size(values).cast("bigint")

"""Five-stage sequential pipeline that converts raw documents to token ids.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. All stages but
the last preserve the input columns, so extra columns pass through regardless of their names. Every
stage accepts an empty DataFrame and nulls in any column.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platetrace.folders import Folder
from platetrace.llm import byte_bpe, language
from platetrace.llm.columns import text_or_empty
from platetrace.llm.corpus import Corpus, configure_for_texts
from platetrace.llm.decontamination import find_contamination
from platetrace.llm.line_dedup import remove_boilerplate
from platetrace.llm.queries import BYTE_BPE_FILE, is_held_out, tokenizer_path
from platetrace.llm.simhash import drop_near_duplicates
from platetrace.scale.scratch import new_scratch_path, scratch_scope

# Well below the 0.5 score of a text mixing two known languages, but above an unknown script's.
MIN_LANGUAGE_SCORE = 0.15


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no corpus language.

    If there are no language labels to train on, keep every document that contains a letter.
    """
    configure_for_texts(spark)
    model = language.fit_language_model(docs.filter(~is_held_out()))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = language.identify_language(_wrap_row_as_struct(docs), model)
    return scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove cross-site boilerplate lines, update ``n_chars`` and drop boilerplate-only documents.

    For an article syndicated across many sites, one copy is kept intact.
    """
    configure_for_texts(spark)
    metadata = F.struct("*").withField("text", F.lit("")).alias("row")
    cleaned_df = remove_boilerplate(docs.select(metadata, "doc_id", "text", "source"))
    row = F.col("row").withField("text", F.col("text"))
    row = row.withField("n_chars", F.length("text").cast("bigint"))
    should_keep = (F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S")
    return cleaned_df.filter(should_keep).select(row.alias("row")).select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    configure_for_texts(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    flagged_df = find_contamination(
        _wrap_row_as_struct(docs), Corpus(spark, sf_dir).benchmark
    )
    return flagged_df.filter(~F.col("contaminated")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``; fail on a round-trip mismatch."""
    configure_for_texts(spark)
    vocabulary = byte_bpe.Vocabulary.from_file(tokenizer_path(BYTE_BPE_FILE))
    metadata = F.struct("*").dropFields("text").alias("row")
    encoded_df = byte_bpe.encode(
        docs.select(metadata, "text"), vocabulary, round_trip=True
    )
    is_lossless = F.col("decoded") == text_or_empty("text").cast("binary")
    token_ids = F.when(is_lossless, F.col("token_ids")).otherwise(
        F.raise_error(
            F.format_string("document %s does not decode to its text", "row.doc_id")
        )
    )
    row = F.col("row").withField("token_ids", token_ids)
    row = row.withField("n_tokens", F.size("token_ids").cast("bigint"))
    return encoded_df.select(row.alias("row")).select("row.*")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each output to shared storage for the next stage.

    Output is committed to ``<out_dir>/<stage name>`` only once complete and is never recomputed.
    A failed run therefore resumes when given the same directory, and a changed corpus needs a new
    one. Each stage's scratch tables are deleted when it ends.
    """
    docs = Corpus(spark, sf_dir).documents
    output_folder = Folder(spark, out_dir or new_scratch_path(spark, "corpus"))
    for name, stage in STAGES:
        if not output_folder.has(name):
            staging_dir = f"_attempts/{name}-{uuid.uuid4().hex}"
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(output_folder / staging_dir)
            output_folder.rename(staging_dir, name)
        docs = spark.read.parquet(output_folder / name)
    return docs


def _wrap_row_as_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(F.struct("*").alias("row"), "text")

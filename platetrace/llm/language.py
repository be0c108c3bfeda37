"""Hierarchical language identification: predict the family, then the language within it.

Both stages use voting among one-vs-one linear SVMs over character n-grams. An SVM within a family
is trained on only two related languages, so its weights focus on the features that separate them.
"""

import math
import re
import sys
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platetrace.llm.batches import as_lists, as_struct, map_slices
from platetrace.llm.columns import text_or_empty
from platetrace.llm.sampling import sample_per_label
from platetrace.scale.parallelism import shuffle_partitions
from platetrace.scale.scratch import materialize

UNDETERMINED = "und"

# ISO 639-1 codes by language family, or by script where that is what makes languages confusable.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt uz",
    "indo-iranian": "bn fa gu hi ku mr ne pa ps si tg ur",
    "dravidian": "kn ml ta te",
    "semitic": "am ar he mt",
    "austronesian": "id jv mg ms su tl",
    "east-asian": "ja ko zh",
}
_OTHER_FAMILY = "other"
_ALL_FAMILIES = ""

_LETTER_PATTERN = r"\p{L}"
_FEATURE_HASH_BITS = 16
_MAX_NGRAM_LENGTH = 4
_SNIPPET_CHARS = (24, 96)
_PENALTY = 4.0
_EPOCHS = 8
_MARGIN_SLOPE = 4.0
_MAX_MODEL_BYTES = 256 << 20
_MIN_LETTER_DOC_PERCENT = 1
_NO_LETTER, _KNOWN_LETTER, _FOREIGN_LETTER = range(3)


@dataclass(frozen=True)
class PairwiseClassifier:
    """One-vs-one classifier with a ``weights`` row per class pair; positive favours the first."""

    classes: list[str]
    weights: np.ndarray

    def winner(self, indices: np.ndarray, values: np.ndarray) -> tuple[str, float]:
        """Return the class with the most pairwise votes and a confidence from 0 to 1.

        Ties are broken by the largest minimum margin, then by class order. The confidence is the
        sigmoid of that margin times the fraction of the text's n-grams seen by the class's SVMs.
        """
        n_classes = len(self.classes)
        if n_classes == 1:
            return self.classes[0], 1.0
        weights = self.weights[:, indices]
        first, second = np.array(list(combinations(range(n_classes), 2))).T
        margins = np.full((n_classes, n_classes), np.inf)
        margins[first, second] = weights @ values
        margins[second, first] = -margins[first, second]
        min_margins = margins.min(axis=1)
        best = np.lexsort((-min_margins, -(margins > 0).sum(axis=1)))[0]
        is_seen = weights[(first == best) | (second == best)].any(axis=0)
        coverage = min(float(np.square(values) @ is_seen), 1.0)
        return self.classes[best], coverage / (
            1 + math.exp(-_MARGIN_SLOPE * min_margins[best])
        )


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier plus one language classifier per family.

    ``alphabet`` marks each code point as a non-letter, a known letter or a foreign letter.
    """

    families: PairwiseClassifier
    languages: dict[str, PairwiseClassifier]
    alphabet: np.ndarray

    def predict(self, text: str) -> tuple[str, float]:
        """Return the predicted language of the whole text and its score.

        The score is the lower of the two stages' confidences times the fraction of known letters.
        N-grams alone cannot detect an unseen script, since its hashes collide with learned ones.
        """
        _, n_known, n_foreign = np.bincount(
            self.alphabet[_to_code_points(text)], minlength=3
        ).tolist()
        if not self.languages or not n_known + n_foreign:
            return UNDETERMINED, 0.0
        features = ngram_features(text)
        family, family_confidence = self.families.winner(*features)
        language, confidence = self.languages[family].winner(*features)
        return language, min(family_confidence, confidence) * (
            n_known / (n_known + n_foreign)
        )


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    docs_per_language: int = 1000,
    families: Mapping[str, str] = FAMILIES,
) -> LanguageModel:
    """Fit a model on at most ``docs_per_language`` distinct texts per language.

    Rows with a null language or no letters are ignored. Each text is augmented with two snippets
    so that the model also handles short texts. Each SVM is fitted in its own task, where the
    languages of a family share one ``docs_per_language`` quota, so task size does not grow with
    the number of languages. Languages not listed in ``families`` form one additional family.
    """
    spark = docs.sparkSession
    labelled = docs.select(F.col(lang).cast("string"), text_or_empty(text)).toDF(
        "lang", "text"
    )
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    sample = sample_per_label(labelled, "lang", "text", docs_per_language)
    examples = materialize(_build_training_examples(sample), "language-examples")

    languages_by_family: dict[str, list[str]] = {}
    for (language,) in sorted(examples.select("label").distinct().collect()):
        languages_by_family.setdefault(
            _get_language_family(language, families), []
        ).append(language)
    class_groups = {
        family: {name: [name] for name in names}
        for family, names in languages_by_family.items()
    }
    class_groups[_ALL_FAMILIES] = languages_by_family
    if (
        sum(math.comb(len(classes), 2) for classes in class_groups.values()) * 4
        << _FEATURE_HASH_BITS
        > _MAX_MODEL_BYTES
    ):
        raise ValueError(
            "the model would be too large to send to tasks; use smaller families"
        )
    pair_assignments = [
        (
            group,
            pair_index,
            language,
            sign,
            math.ceil(docs_per_language / len(class_languages)),
        )
        for group, classes in class_groups.items()
        for pair_index, class_pair in enumerate(combinations(classes.values(), 2))
        for class_languages, sign in zip(class_pair, (1, -1))
        for language in class_languages
    ]
    svm_weights = (
        spark.createDataFrame(
            pair_assignments, "vote string, pair int, label string, sign int, quota int"
        )
        .join(examples, "label")
        .filter(F.col("place") <= F.col("quota"))
        .repartition(shuffle_partitions(spark), "vote", "pair")
        .groupBy("vote", "pair")
        .applyInArrow(_fit_svm, "vote string, pair int, weights binary")
    )
    weights = {
        group: np.zeros(
            (math.comb(len(classes), 2), 1 << _FEATURE_HASH_BITS), np.float32
        )
        for group, classes in class_groups.items()
    }
    for row in svm_weights.collect():
        weights[row.vote][row.pair] = np.frombuffer(row.weights, np.float32)
    classifiers = {
        group: PairwiseClassifier(list(classes), weights[group])
        for group, classes in class_groups.items()
    }
    return LanguageModel(
        classifiers.pop(_ALL_FAMILIES), classifiers, _build_alphabet(examples)
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, using only the text and without a shuffle.

    Clear prose scores above 0.9, an even mix of two trained languages about 0.5, and an unknown
    script 0. A single-language model scores only by the fraction of known letters. Null texts and
    texts without letters get ``und`` with score 0, as do all texts if the model is empty.
    Duplicate rows are preserved.
    """

    def predict_batch(texts: pa.Array) -> pa.StructArray:
        languages, scores = zip(*map(model.predict, texts.to_pylist()))
        return as_struct(
            lang_pred=pa.array(languages), score=pa.array(scores, pa.float64())
        )

    prediction = map_slices(
        predict_batch, text_or_empty(text), "lang_pred string, score double"
    )
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def ngram_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse unit vector: hashed 1- to 4-gram indices and square-rooted frequencies."""
    code_points = _to_code_points(f" {text} ")
    is_word_char = (code_points >= ord("À")) | (
        (code_points >= ord("a")) & (code_points <= ord("z"))
    )
    code_points = np.where(is_word_char, code_points, ord(" "))[
        is_word_char | np.append(True, is_word_char[:-1])
    ]
    counts = np.zeros(1 << _FEATURE_HASH_BITS, np.int32)
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + code_points[offset:]) * np.uint32(0x9E3779B1)
        np.add.at(
            counts, (hashes >> (32 - _FEATURE_HASH_BITS)).astype(np.intp), np.int32(1)
        )
    indices = np.flatnonzero(counts > 0)
    return indices, np.sqrt(counts[indices] / counts[indices].sum()).astype(np.float32)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)


def _build_alphabet(examples: DataFrame) -> np.ndarray:
    """Mark letters in at least 1% of a language's texts as known, so rare quotes don't count."""
    # Append a null to each text's characters; its count is the number of texts.
    characters = F.explode(F.array_append("characters", F.lit(None).cast("int"))).alias(
        "point"
    )
    char_counts = examples.filter(F.col("view") == 0).select("label", characters)
    char_counts = char_counts.groupBy("label", "point").count()
    n_docs = F.max("count").over(Window.partitionBy("label"))
    char_counts = char_counts.withColumn(
        "usual", 100 * F.col("count") >= _MIN_LETTER_DOC_PERCENT * n_docs
    )
    known_code_points = {
        code_point
        for (code_point,) in char_counts.filter("usual")
        .select("point")
        .distinct()
        .collect()
    }

    alphabet = np.full(sys.maxunicode + 1, _NO_LETTER, np.uint8)
    for code_point in map(
        ord, regex.findall(_LETTER_PATTERN, "".join(map(chr, range(len(alphabet)))))
    ):
        alphabet[code_point] = (
            _KNOWN_LETTER if code_point in known_code_points else _FOREIGN_LETTER
        )
    return alphabet


def _get_language_family(language: str, families: Mapping[str, str]) -> str:
    code = re.split("[-_]", language.lower())[0]
    return next(
        (name for name, codes in families.items() if code in codes.split()),
        _OTHER_FAMILY,
    )


def _build_training_examples(sample: DataFrame) -> DataFrame:
    def featurize(texts: pa.Array) -> pa.StructArray:
        contents = texts.to_pylist()
        indices, values = zip(*map(ngram_features, contents))
        sizes = list(map(len, indices))
        characters = [list(map(ord, set(content.lower()))) for content in contents]
        return as_struct(
            slots=as_lists(np.concatenate(indices).astype(np.int32), sizes),
            values=as_lists(np.concatenate(values), sizes),
            characters=pa.array(characters, pa.list_(pa.int32())),
        )

    snippets = []
    for size in map(F.lit, _SNIPPET_CHARS):
        start = F.pmod(
            F.hash("text", size), F.greatest(F.length("text") - size, F.lit(1))
        )
        snippets.append(F.substr("text", start + 1, size))
    text_variants = F.posexplode(F.array("text", *snippets)).alias("view", "text")
    schema = "slots array<int>, values array<float>, characters array<int>"
    features = map_slices(featurize, F.col("text"), schema)
    featurized = sample.select("label", "place", text_variants).withColumn(
        "features", features
    )
    return featurized.select("label", "place", "view", "features.*")


def _fit_svm(examples: pa.Table) -> pa.Table:
    """Fit a class-balanced squared-hinge SVM by dual coordinate descent (Hsieh et al., 2008)."""
    examples = examples.sort_by(
        [(name, "ascending") for name in ("place", "view", "label")]
    )
    signs = examples["sign"].to_numpy()
    indices = [row.values.to_numpy() for row in examples["slots"]]
    values = [row.values.to_numpy() for row in examples["values"]]
    class_fraction = np.where(signs > 0, np.mean(signs > 0), np.mean(signs < 0))
    ridge = class_fraction / _PENALTY

    weights = np.zeros(1 << _FEATURE_HASH_BITS, np.float32)
    alphas = np.zeros(len(signs))
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(signs)):
            gradient = (
                signs[i] * (weights[indices[i]] @ values[i]) - 1 + ridge[i] * alphas[i]
            )
            if step := max(-gradient / (1 + ridge[i]), -alphas[i]):
                alphas[i] += step
                weights[indices[i]] += float(step * signs[i]) * values[i]
    return examples.select(["vote", "pair"])[:1].append_column(
        "weights", [[weights.tobytes()]]
    )

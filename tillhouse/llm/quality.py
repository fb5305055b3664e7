"""A weakly supervised text quality classifier that needs no manual quality labels.

Overlapping labelling functions vote on every document. A label model estimates their accuracies from
their agreement, and its posteriors train a linear scorer on hashed words and text metrics. The scorer
generalises to texts on which the labelling functions abstain or disagree.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.tasks import Columns, add_columns, map_tables
from tillhouse.llm.texts import TextBuffer, WordSpans, letter_or_digit
from tillhouse.llm.weak_labels import ABSTAIN, ACCEPT, REJECT, LabelModel, LinearScorer

NUM_HASHED_FEATURES = 1 << 20

# Ratio metrics are unreliable below this word count, so they are set to NaN.
_MIN_WORDS = 10

# Thresholds for binarising metrics. A metric activates one feature for each threshold it reaches.
_BIN_EDGES = np.array(
    [0.002, 0.005, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 1, 2, 3]
)

# ASCII symbols that are uncommon in prose, and clause-ending punctuation.
_SYMBOLS, _STOPS = b"!#$%&*+<=>@[\\]^_`{|}~", b".,;:?"
_BYTE_KINDS = np.zeros(256, np.uint8)
for _kind, _bytes in enumerate([_SYMBOLS, _STOPS, range(ord("A"), ord("Z") + 1)], 1):
    _BYTE_KINDS[list(_bytes)] = _kind


@dataclass(frozen=True)
class LabellingFunction:
    """A threshold rule on one metric: accept at or beyond `good`, reject at or beyond `bad`, otherwise abstain."""

    measure: str
    good: float
    bad: float

    def votes(self, metrics: Mapping[str, np.ndarray]) -> np.ndarray:
        """Return ACCEPT, REJECT or ABSTAIN for each text."""
        scaled = (metrics[self.measure] - self.good) / (self.bad - self.good)
        return np.select([scaled <= 0, scaled >= 1], [ACCEPT, REJECT], ABSTAIN).astype(
            np.int8
        )


# A text must pass every aspect. Each aspect has its own label model, because labelling functions that
# detect different defects would otherwise appear to conflict.
ASPECTS = {
    "prose": (
        LabellingFunction("symbols_per_word", good=0.1, bad=0.3),
        LabellingFunction("symbol_share", good=0.02, bad=0.05),
        LabellingFunction("wide_gap_share", good=0.15, bad=0.35),
        LabellingFunction("letter_share", good=0.74, bad=0.68),
        LabellingFunction("capital_share", good=0.15, bad=0.35),
        LabellingFunction("short_word_share", good=0.15, bad=0.06),
        LabellingFunction("stops_per_word", good=0.04, bad=0.015),
    ),
    "variety": (
        LabellingFunction("echo_share", good=0.1, bad=0.3),
        LabellingFunction("top_word_share", good=0.2, bad=0.4),
        LabellingFunction("vocabulary_growth", good=0.78, bad=0.68),
    ),
    "civility": (
        LabellingFunction("abusive_words", good=0, bad=2),
        LabellingFunction("distinct_abusive_words", good=0, bad=2),
        LabellingFunction("abusive_share", good=0.001, bad=0.005),
    ),
}


@dataclass(frozen=True)
class QualityClassifier:
    """The fitted label model and scorer for each aspect, plus the list of abusive terms."""

    label_models: Mapping[str, LabelModel]
    scorers: Mapping[str, LinearScorer]
    abusive_terms: Sequence[str]


def mine_abusive_terms(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 20_000,
    max_terms: int = 10_000,
    min_doc_freq: int = 4,
) -> list[str]:
    """Return words that occur almost exclusively in documents labelled toxic, regardless of language.

    Samples up to `max_labels` rows of `labels` (`doc_id`, `toxic`) by hash. Null labels are ignored,
    a document is toxic if any of its labels is true, and duplicate texts count once.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
    )
    sample = doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_labels)
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("text", "toxic")
        .distinct()
    )
    words = F.array_distinct(
        F.split(F.lower("text"), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    )
    terms = (
        texts.select(F.explode(words).alias("word"), "toxic")
        .groupBy("word")
        .agg(F.count_if("toxic").alias("reported"), F.count("*").alias("texts"))
        .filter(
            (
                F.col("reported")
                >= F.greatest(0.95 * F.col("texts"), F.lit(min_doc_freq))
            )
            & (F.col("word") != "")
        )
    )
    return [
        term.word
        for term in terms.orderBy(F.desc("reported"), "word").limit(max_terms).collect()
    ]


def train_quality_classifier(
    docs: DataFrame,
    abusive_terms: Sequence[str] = (),
    aspects: Mapping[str, Sequence[LabellingFunction]] = ASPECTS,
    sample_texts: int = 20_000,
    sample_bytes: int = 32 << 20,
    active_features: int = 400,
) -> QualityClassifier:
    """Fit the label models on the votes for every `text`, and the scorers on a sample.

    The hash-based sample contains at most `sample_texts` distinct texts, totalling up to roughly
    `sample_bytes`. Only the sample and the counts per vote pattern are collected to the driver.
    Training on an empty corpus yields a classifier that keeps everything.
    """
    labellers = [
        labeller
        for aspect_labellers in aspects.values()
        for labeller in aspect_labellers
    ]

    def apply_labellers(text_features: _TextFeatures) -> pa.Array:
        votes = np.column_stack(
            [labeller.votes(text_features.measures) for labeller in labellers]
        )
        return pa.FixedSizeListArray.from_arrays(votes.ravel(), len(labellers))

    def label_batch(table: pa.Table) -> Columns:
        text_features = _TextFeatures(table["text"], abusive_terms)
        return apply_labellers(text_features), text_features.sizes

    def featurise_batch(table: pa.Table) -> Columns:
        text_features = _TextFeatures(table["text"], abusive_terms)
        rows, cols = text_features.features()
        return (
            table["ticket"],
            apply_labellers(text_features),
            arrays.group_into_lists(cols, rows, len(table)),
        )

    votes = map_tables(
        docs.select("text"), label_batch, "votes array<tinyint>, bytes bigint"
    )
    vote_counts = (
        votes.groupBy("votes")
        .agg(F.count("*").alias("texts"), F.sum("bytes").alias("bytes"))
        .toArrow()
    )
    text_counts = vote_counts["texts"].to_numpy()
    byte_counts = vote_counts["bytes"].to_numpy()

    rate = min(
        sample_texts / max(text_counts.sum(), 1),
        sample_bytes / max(byte_counts.sum(), 1),
    )
    sampled = docs.select(
        (F.xxhash64("text") / 2.0**64 + 0.5).alias("ticket"), "text"
    ).filter(F.col("ticket") <= rate)
    featurised = map_tables(
        sampled,
        featurise_batch,
        "ticket double, votes array<tinyint>, slots array<int>",
    )
    train_set = (
        featurised.dropDuplicates(["ticket"])
        .orderBy("ticket")
        .limit(sample_texts)
        .toArrow()
    )
    features = arrays.combine_chunks(train_set["slots"])
    rows = features.value_parent_indices().to_numpy()
    cols = features.flatten().to_numpy()

    def select_votes(
        table: pa.Table, aspect_labellers: Sequence[LabellingFunction]
    ) -> np.ndarray:
        matrix = (
            arrays.combine_chunks(table["votes"])
            .flatten()
            .to_numpy()
            .reshape(-1, len(labellers))
        )
        return matrix[:, [labellers.index(labeller) for labeller in aspect_labellers]]

    models, scorers = {}, {}
    for aspect, aspect_labellers in aspects.items():
        models[aspect] = model = LabelModel.fit(
            select_votes(vote_counts, aspect_labellers), text_counts
        )
        targets = model.posterior(select_votes(train_set, aspect_labellers))
        scorers[aspect] = LinearScorer.fit(
            rows, cols, targets, NUM_HASHED_FEATURES, active_features, model.good_share
        )
    return QualityClassifier(models, scorers, abusive_terms)


def classify_quality(
    docs: DataFrame, classifier: QualityClassifier, threshold: float = 0.5
) -> DataFrame:
    """Add an `<aspect>_score` in [0, 1] per aspect, and a `keep` flag set when all scores reach `threshold`.

    Null texts and texts with no letters or digits score 0. Identical texts get identical scores.
    """

    def score_batch(table: pa.Table) -> Columns:
        features = _TextFeatures(table["text"], classifier.abusive_terms)
        indices = features.features()
        scores = [
            scorer.score(*indices, len(table)) * features.has_words
            for scorer in classifier.scorers.values()
        ]
        return *scores, np.min(scores, axis=0) >= threshold

    score_schema = ", ".join(
        [*(f"{aspect}_score double" for aspect in classifier.scorers), "keep boolean"]
    )
    return add_columns(docs, score_batch, score_schema, "text")


def drop_low_quality(
    docs: DataFrame, classifier: QualityClassifier, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that pass `classify_quality`, preserving the input columns."""
    wrapped = docs.select(F.struct("*").alias("doc"), "text")
    return (
        classify_quality(wrapped, classifier, threshold).filter("keep").select("doc.*")
    )


class _TextFeatures:
    """Quality metrics and hashed scorer features for a batch of texts."""

    def __init__(self, column: pa.ChunkedArray, abusive_terms: Sequence[str]):
        texts = TextBuffer(column)
        words = WordSpans(texts, letter_or_digit, lower=True)
        self.sizes = texts.ends - texts.starts
        self.has_words = words.counts > 0
        hashes = words.hashes()
        lengths = words.ends - words.starts
        rows = np.repeat(np.arange(texts.count), words.counts)
        keys = rows * NUM_HASHED_FEATURES + _feature_indices(hashes)
        self._word_keys, term_freqs = np.unique(keys, return_counts=True)

        def sum_per_text(
            rows: np.ndarray, values: np.ndarray | None = None
        ) -> np.ndarray:
            return np.bincount(rows, values, texts.count)

        kinds = _BYTE_KINDS.take(texts.data)
        positions_by_kind = (np.flatnonzero(kinds == kind) for kind in (1, 2, 3))
        n_symbols, n_punct, n_upper = (
            np.diff(pos.searchsorted(texts.offsets)) for pos in positions_by_kind
        )
        wide_gaps = (words.starts[1:] - words.ends[:-1] > len(", ")) & (
            rows[1:] == rows[:-1]
        )
        max_term_freqs = np.zeros(texts.count, np.int64)
        np.maximum.at(
            max_term_freqs, self._word_keys // NUM_HASHED_FEATURES, term_freqs
        )
        abusive = _find_hash_indices(
            hashes,
            WordSpans(
                TextBuffer(pa.array(abusive_terms, pa.string())), letter_or_digit, True
            ).hashes(),
        )

        n_words = np.where(words.counts >= _MIN_WORDS, words.counts, np.nan)
        n_letters = np.where(
            words.counts >= _MIN_WORDS, sum_per_text(rows, lengths), np.nan
        )
        self.measures = {
            "symbols_per_word": n_symbols / n_words,
            "symbol_share": n_symbols / (n_symbols + n_letters),
            "wide_gap_share": sum_per_text(rows[1:][wide_gaps]) / n_words,
            "letter_share": n_letters / self.sizes,
            "capital_share": n_upper / n_letters,
            "short_word_share": sum_per_text(rows[lengths <= 3]) / n_words,
            "stops_per_word": n_punct / n_words,
            "echo_share": sum_per_text(rows[~arrays.changes(keys)]) / n_words,
            "top_word_share": max_term_freqs / n_words,
            "vocabulary_growth": np.log1p(
                sum_per_text(self._word_keys // NUM_HASHED_FEATURES)
            )
            / np.log1p(n_words),
            "abusive_words": sum_per_text(rows[abusive]),
            "distinct_abusive_words": sum_per_text(
                np.unique(keys[abusive]) // NUM_HASHED_FEATURES
            ),
            "abusive_share": sum_per_text(rows[abusive]) / n_words,
        }

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return sparse (row, feature) indices, sorted by row, for words and above/below-threshold indicators."""
        values = np.column_stack(list(self.measures.values()))[:, :, None]
        rows, bins = np.nonzero(
            np.stack([values >= _BIN_EDGES, values < _BIN_EDGES], axis=3).reshape(
                len(values), -1
            )
        )
        bin_keys = rows * NUM_HASHED_FEATURES + _feature_indices(
            arrays.mix64(bins.astype(np.uint64) + arrays.GOLDEN_RATIO_64)
        )
        keys = np.sort(np.concatenate([self._word_keys, bin_keys]))
        return np.divmod(keys[arrays.changes(keys)], NUM_HASHED_FEATURES)


def _feature_indices(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (NUM_HASHED_FEATURES - 1)


def _find_hash_indices(hashes: np.ndarray, target_hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the `hashes` that appear in `target_hashes`."""
    prefilter = np.zeros(NUM_HASHED_FEATURES, bool)
    prefilter[_feature_indices(target_hashes)] = True
    candidates = np.flatnonzero(prefilter[_feature_indices(hashes)])
    return candidates[np.isin(hashes[candidates], target_hashes)]

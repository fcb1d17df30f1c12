"""A toxicity classifier trained on confirmed toxic documents and unlabelled ones.

Moderation provides positive examples but no confirmed negatives. Non-negative positive-unlabelled (PU) learning
needs only those positives, a sample of the corpus and the class prior (the toxic fraction of the corpus).

The features are counts of selected words and word prefixes, called cues. Prefixes let the model generalise across
forms of the same word. Feature selection runs in Spark; the weights are fitted in NumPy on bounded samples.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    greatest,
    lit,
    make_valid_utf8,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tripflow.llm.batches import (
    to_list_array,
    run_starts,
    split_batches,
    split_texts_by_bytes,
)
from tripflow.llm.pu_learning import (
    SparseExamples,
    LinearClassifier,
    fit_non_negative_pu,
    log_odds,
)
from tripflow.llm.tables import (
    bounded_sample,
    select_id_and_text,
    stored,
    text_or_empty,
)
from tripflow.llm.words import TokenizedTexts
from tripflow.storage import files

log = logging.getLogger(__name__)

MAX_POSITIVES = 10_000
MAX_UNLABELLED = 30_000
MAX_CUES = 5_000
THRESHOLD = 0.5
DEFAULT_PRIOR = 0.1

_PREFIX_LENGTHS = range(3, 9)
_WORD_END = "$"
_TEXT_BATCH_BYTES = 3 << 20
_MIN_LIFT = 2
_MIN_DEVIANCE = 5
_PARAGRAPH_WORDS = 100
_COUNT_SCALE = 1000
_COUNT_COLUMNS = ("held_any", "held_toxic", "dense_any", "dense_toxic")
# Cap the bias so that a text with no cues stays below the default threshold, however high the prior.
_MAX_BIAS = log_odds(0.45)


@dataclass(frozen=True)
class ToxicityModel:
    """A feature vocabulary (``cues``) and a linear classifier with one weight per cue. Whole-word cues end in ``$``."""

    cues: pa.Array
    classifier: LinearClassifier

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text, taken as a whole, is toxic."""
        examples = (
            _vectorise_texts(texts[chunk], self.cues)
            for chunk in split_texts_by_bytes(texts, _TEXT_BATCH_BYTES)
        )
        return np.concatenate(
            [np.empty(0), *map(self.classifier.probabilities, examples)]
        )

    def score(self, column: str = "text") -> Column:
        """Apply ``scores`` to ``column`` as an Arrow UDF. Null or empty text scores the same as text with no cues."""
        return arrow_udf(lambda texts: pa.array(self.scores(texts)), "double")(
            _to_valid_utf8(column)
        )


def train_toxicity_model(
    positives_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    max_positives: int = MAX_POSITIVES,
    max_unlabelled: int = MAX_UNLABELLED,
    max_cues: int = MAX_CUES,
) -> ToxicityModel:
    """Train on confirmed toxic documents and unlabelled ones, where ``prior`` is the toxic fraction of the latter.

    Both DataFrames have doc_id and text, and may overlap. Training uses deterministic random samples of at most
    ``max_positives`` and ``max_unlabelled`` whole documents; ids only determine which are sampled. If either input
    is empty, or the prior is 0 or 1, the model is constant and predicts the prior. In all cases, the score of a
    text with no cues is capped at 0.45.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"The prior is a share between 0 and 1, not {prior}")

    def sample_documents(
        documents_df: DataFrame, max_rows: int, is_positive: bool
    ) -> DataFrame:
        sample_df = bounded_sample(select_id_and_text(documents_df), "doc_id", max_rows)
        return sample_df.select(
            "doc_id",
            _to_valid_utf8("text").alias("text"),
            lit(is_positive).alias("positive"),
        )

    training_df = stored(
        sample_documents(positives_df, max_positives, True).union(
            sample_documents(unlabelled_df, max_unlabelled, False)
        ),
        "examples",
    )
    class_counts = dict(training_df.groupBy("positive").count().collect())
    if len(class_counts) < 2 or prior in (0, 1):
        log.warning(
            "There is nothing to learn toxicity from; all texts get the same score"
        )
        constant_classifier = LinearClassifier(
            np.empty(0), min(log_odds(prior), _MAX_BIAS)
        )
        return ToxicityModel(pa.array([], pa.string()), constant_classifier)

    cues = _select_cues(
        training_df, class_counts[True], class_counts[False], prior, max_cues
    )
    examples, is_positive = _collect_examples(training_df, cues)
    classifier = fit_non_negative_pu(examples, is_positive, len(cues), prior)
    nonzero_indices = np.flatnonzero(classifier.weights)
    return ToxicityModel(
        cues.take(nonzero_indices),
        LinearClassifier(
            classifier.weights[nonzero_indices], min(classifier.bias, _MAX_BIAS)
        ),
    )


def train_from_labels(documents_df: DataFrame, labels_df: DataFrame) -> ToxicityModel:
    """Train on ``documents_df``, a random subset of which is labelled in ``labels_df`` (doc_id, toxic).

    Documents labelled 1 are the positives, and the fraction of such labels is the class prior. Labels of 0 only
    affect the prior: all documents are treated as unlabelled. Null labels are ignored. If every label is 1, the
    prior cannot be estimated and ``DEFAULT_PRIOR`` is used.
    """
    is_toxic = col("toxic").cast("int") == 1
    prior = labels_df.agg(zeroifnull(avg(is_toxic.cast("double")))).first()[0]
    if prior == 1:
        log.warning(
            "All labels are toxic; assuming that a share of %g of the corpus is",
            DEFAULT_PRIOR,
        )
        prior = DEFAULT_PRIOR
    positive_ids_df = (
        labels_df.filter(is_toxic)
        .select("doc_id")
        .join(documents_df.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_ids_df = (
        positive_ids_df.distinct().orderBy(xxhash64("doc_id")).limit(MAX_POSITIVES)
    )
    return train_toxicity_model(
        documents_df.join(broadcast(sampled_ids_df), "doc_id", "left_semi"),
        documents_df,
        prior,
    )


def score_toxicity(documents_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column with each row's toxicity score. Requires no shuffle."""
    return documents_df.withColumn("score", model.score())


def drop_toxic(
    documents_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Duplicate rows are all kept or all dropped."""
    return documents_df.filter(model.score() < threshold)


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Write the model to a new JSON file containing the bias and a mapping from cue to weight."""
    weights = dict(zip(model.cues.to_pylist(), model.classifier.weights.tolist()))
    files.write_json_atomic(
        spark, path, {"bias": model.classifier.bias, "weights": weights}
    )


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load the model saved at ``path``, so new data can be scored without labels or retraining."""
    model_data = files.read_json(spark, path)
    classifier = LinearClassifier(
        np.fromiter(model_data["weights"].values(), float), model_data["bias"]
    )
    return ToxicityModel(pa.array(list(model_data["weights"]), pa.string()), classifier)


def _to_valid_utf8(column: str) -> Column:
    return make_valid_utf8(text_or_empty(column))


def _generate_cue_candidates(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the whole-word cues, then one array of prefixes per prefix length, with null where a word is too short."""
    yield pc.binary_join_element_wise(vocabulary, _WORD_END, "")
    word_lengths = pc.utf8_length(vocabulary)
    for prefix_length in _PREFIX_LENGTHS:
        yield pc.if_else(
            pc.greater_equal(word_lengths, prefix_length),
            pc.utf8_slice_codeunits(vocabulary, 0, prefix_length),
            None,
        )


def _count_text_cue_pairs(
    words: TokenizedTexts, cue_index_by_word: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count cue occurrences per text, returning parallel arrays of text indices, cue indices and counts."""
    cue_indices = cue_index_by_word.fill_null(-1).to_numpy()[words.codes]
    positions = np.flatnonzero(cue_indices >= 0)
    pair_keys = np.sort(words.text_of(positions) << 32 | cue_indices[positions])
    run_offsets = run_starts(pair_keys)
    return (
        pair_keys[run_offsets] >> 32,
        pair_keys[run_offsets] & 0xFFFFFFFF,
        np.diff(run_offsets, append=len(pair_keys)),
    )


def _vectorise_texts(texts: pa.Array, cues: pa.Array) -> SparseExamples:
    words = TokenizedTexts.folded(texts)
    pair_counts = [
        _count_text_cue_pairs(words, pc.index_in(candidates, cues))
        for candidates in _generate_cue_candidates(words.vocabulary)
    ]
    rows, columns, counts = map(np.concatenate, zip(*pair_counts))
    row_order = np.argsort(rows, kind="stable")
    # Normalise sublinearly by length: long texts contain more cues by chance, but a plain rate lets padding hide abuse.
    values = np.log1p(counts) * ((words.counts() + 100) / 300)[rows] ** -0.3
    return SparseExamples(
        len(texts), rows[row_order], columns[row_order], values[row_order]
    )


def _count_texts_by_cue(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each cue's plain and density-weighted document frequency, for unlabelled and positive texts.

    A text gets full weight if it averages at least one occurrence per ``_PARAGRAPH_WORDS`` words. Both frequencies
    are integers scaled by ``_COUNT_SCALE``, so their sums do not depend on the partitioning.
    """
    for batch in split_batches(batches, "text", _TEXT_BATCH_BYTES):
        words = TokenizedTexts.folded(batch["text"])
        is_positive = batch["positive"].to_numpy(zero_copy_only=False)
        for candidates in map(
            pc.dictionary_encode, _generate_cue_candidates(words.vocabulary)
        ):
            rows, cue_indices, counts = _count_text_cue_pairs(words, candidates.indices)
            bins = 2 * cue_indices + is_positive[rows]
            num_bins = 2 * len(candidates.dictionary)
            density = np.minimum(
                _COUNT_SCALE * _PARAGRAPH_WORDS * counts // words.counts()[rows],
                _COUNT_SCALE,
            )
            doc_freq = _COUNT_SCALE * np.bincount(bins, None, num_bins)
            weighted_freq = np.bincount(bins, density, num_bins).astype(int)
            yield pa.record_batch(
                [
                    candidates.dictionary,
                    doc_freq[::2],
                    doc_freq[1::2],
                    weighted_freq[::2],
                    weighted_freq[1::2],
                ],
                ["cue", *_COUNT_COLUMNS],
            )


def _select_cues(
    training_df: DataFrame,
    num_positives: int,
    num_unlabelled: int,
    prior: float,
    max_cues: int,
) -> pa.Array:
    """Select the cues most overrepresented in toxic texts relative to the corpus, ranked by binomial deviance.

    Both plain and density-weighted document frequency are tested. Long texts contain almost any word by chance,
    so with few examples only density separates such a cue from the noise.
    """

    def compute_deviance(positive_freq: Column, unlabelled_freq: Column) -> Column:
        pooled_rate = (positive_freq + unlabelled_freq) / (
            num_positives + num_unlabelled
        )

        def log_likelihood_ratio(count: Column, num_texts: int) -> Column:
            return when(
                count > 0, count * F.log(try_divide(count / num_texts, pooled_rate))
            ).otherwise(0)

        # Lift cannot exceed 1 / prior, so lower the minimum when much of the corpus is toxic.
        meets_min_lift = (
            positive_freq / num_positives
            >= min(_MIN_LIFT, prior**-0.5) * unlabelled_freq / num_unlabelled
        )
        return when(
            meets_min_lift,
            2
            * (
                log_likelihood_ratio(positive_freq, num_positives)
                + log_likelihood_ratio(unlabelled_freq, num_unlabelled)
            ),
        )

    counts_df = training_df.mapInArrow(
        _count_texts_by_cue,
        ", ".join(["cue string", *(f"{name} long" for name in _COUNT_COLUMNS)]),
    )
    totals_df = counts_df.groupBy("cue").agg(
        *((F.sum(name) / _COUNT_SCALE).alias(name) for name in _COUNT_COLUMNS)
    )
    deviance = greatest(
        *(
            compute_deviance(col(f"{metric}_toxic"), col(f"{metric}_any"))
            for metric in ("held", "dense")
        )
    )
    top_cues_df = (
        totals_df.filter(deviance >= _MIN_DEVIANCE)
        .orderBy(deviance.desc(), "cue")
        .limit(max_cues)
    )
    return pa.array([row.cue for row in top_cues_df.collect()], pa.string())


def _collect_examples(
    training_df: DataFrame, cues: pa.Array
) -> tuple[SparseExamples, np.ndarray]:
    """Collect the feature vectors and positive mask to the driver in a deterministic order, without the raw text."""

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _TEXT_BATCH_BYTES):
            examples = _vectorise_texts(batch["text"], cues)
            offsets = np.searchsorted(examples.rows, np.arange(len(batch) + 1))
            feature_columns = {
                "cues": to_list_array(offsets, examples.columns),
                "values": to_list_array(offsets, examples.values),
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "positive": batch["positive"],
                    **feature_columns,
                }
            )

    schema = "doc_id long, positive boolean, cues array<long>, values array<double>"
    table = (
        training_df.mapInArrow(extract_features, schema)
        .toArrow()
        .sort_by([("positive", "ascending"), ("doc_id", "ascending")])
    )
    cue_indices = table["cues"].combine_chunks()
    values = table["values"].combine_chunks()
    arrays = (
        cue_indices.value_parent_indices(),
        cue_indices.flatten(),
        values.flatten(),
    )
    return (
        SparseExamples(len(table), *(array.to_numpy() for array in arrays)),
        table["positive"].to_numpy(),
    )

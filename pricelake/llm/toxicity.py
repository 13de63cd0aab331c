"""Classify toxicity by comparing how well a text compresses with toxic and non-toxic dictionaries.

Each dictionary is trained only on its own class. Every window of a text is compressed with both.
The bytes saved by the toxic dictionary are binned by thresholds, and each bin has a weight of
evidence estimated on held-out texts.

The non-toxic dictionary has a much lower minimum support than the toxic one. Otherwise sampling
noise would often leave a harmless word in the toxic dictionary only.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from pricelake.llm.batches import (
    MemoizedFunction,
    build_binary_array,
    counts_to_offsets,
    decoded,
    flatten_binary_array,
    map_slices,
    ragged_range,
)
from pricelake.llm.dictionaries import (
    DictionaryTrainer,
    compute_compressed_lengths,
    create_compressor,
    normalize_words,
)
from pricelake.llm.rows import select_id_and_text, materialize, build_row_struct

# Minimum support for a dictionary segment: (count, fraction) of the class's texts that contain it.
NON_TOXIC_SUPPORT = (2, 0.0015)
TOXIC_SUPPORT = (3, 0.01)
SAVINGS_THRESHOLDS = (0, 1, 2, 3, 4, 5)
TOXICITY_THRESHOLD = 0.5

_NUM_SAVINGS_BINS = len(SAVINGS_THRESHOLDS) + 1
_NUM_FOLDS = 4
_MODEL_SCHEMA = """ordinary binary, toxic binary, window_words long, evidence array<double>, slope double,
    intercept double"""


class WindowCompressionScorer:
    """Compresses text windows with both dictionaries, caching the result per distinct window."""

    def __init__(
        self, non_toxic_dictionary: bytes, toxic_dictionary: bytes, window_words: int
    ) -> None:
        self._compressors = create_compressor(non_toxic_dictionary), create_compressor(
            toxic_dictionary
        )
        self._window_words = window_words
        self._classes = MemoizedFunction(self._classify)

    def saving_classes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's bin (number of `SAVINGS_THRESHOLDS` met) and window counts per text."""
        words = normalize_words(texts)
        window_counts = -(-words.counts // self._window_words)
        text_idx, window_idx = ragged_range(window_counts)
        start_words = words.bounds[text_idx] + window_idx * self._window_words
        windows = build_binary_array(
            words.data, np.append(words.starts[start_words], len(words.data))
        )
        return flatten_binary_array(self._classes(windows))[0], window_counts

    def _classify(self, windows: pa.Array) -> pa.Array:
        non_toxic_lengths, toxic_lengths = compute_compressed_lengths(
            windows, *self._compressors
        )
        bins = np.searchsorted(
            SAVINGS_THRESHOLDS, non_toxic_lengths - toxic_lengths, "right"
        )
        return build_binary_array(bins.astype(np.uint8), np.arange(len(windows) + 1))


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries, the weight of evidence per savings bin, and the logistic coefficients."""

    ordinary: bytes
    toxic: bytes
    window_words: int
    evidence: list[float]
    slope: float
    intercept: float

    def scorer(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function giving each text's toxicity probability (0 if no letters or digits)."""
        window_scorer = WindowCompressionScorer(
            self.ordinary, self.toxic, self.window_words
        )

        def score_texts(texts: pa.Array) -> np.ndarray:
            bins, window_counts = window_scorer.saving_classes(texts)
            text_evidence = _aggregate_text_evidence(
                np.array(self.evidence)[bins], window_counts
            )
            return np.where(
                window_counts > 0,
                _sigmoid(self.slope * text_evidence + self.intercept),
                0.0,
            )

        return score_texts


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 5000,
    max_bytes: int = 2**23,
    window_words: int = 1,
) -> ToxicityModel:
    """Fit a model on the `text` of the `docs` whose `toxic` value in `labels` is 0 or 1.

    Each class contributes a deterministic random sample of distinct, untruncated texts, limited to
    `max_texts` texts and `max_bytes` in total. The model is fitted in a single task. Rows with a
    null id, text or label are excluded, and an id with both labels is treated as toxic. If a class
    is missing, every text is scored with the smoothed toxic rate of the labels.

    With multi-word windows, the larger dictionary's savings on the other words mask much of the
    savings on a toxic word.
    """
    sample_df, toxic_rate = sample_training_data(docs, labels, max_texts, max_bytes)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            table = pa.Table.from_batches(batch_list).sort_by("draw")
            texts = _sanitize_utf8(table["text"].combine_chunks())
            model = fit_model(
                texts, table["toxic"].to_numpy(), toxic_rate, window_words
            )
            yield pa.RecordBatch.from_pylist([asdict(model)])

    model_rows = (
        sample_df.repartition(1)
        .mapInArrow(fit_partition, _MODEL_SCHEMA)
        .toArrow()
        .to_pylist()
    )
    if not model_rows:
        return fit_model(
            pa.array([], pa.string()), np.zeros(0, bool), toxic_rate, window_words
        )
    return ToxicityModel(**model_rows[0])


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> tuple[DataFrame, float]:
    """Return the training sample (`text`, `toxic`, sort key `draw`) and the smoothed toxic rate."""
    doc_labels = labels.where(col("toxic").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg((F.max("toxic") == 1).alias("toxic"))
    texts_df = select_id_and_text(docs).withColumn("draw", xxhash64("text"))
    sizes_df = texts_df.select("doc_id", "draw", octet_length("text").alias("size"))
    labelled_df = sizes_df.where(col("size").between(1, max_bytes)).join(
        doc_labels, "doc_id"
    )
    distinct_df = materialize(
        labelled_df.groupBy("draw", "size").agg(F.max("toxic").alias("toxic"))
    )
    class_counts = dict(distinct_df.groupBy("toxic").count().collect())

    sampled_rows = []
    for label in class_counts:
        rows = (
            distinct_df.where(col("toxic") == label)
            .orderBy("draw")
            .limit(max_texts)
            .collect()
        )
        sampled_rows += compress(
            rows, np.cumsum([row.size for row in rows]) <= max_bytes
        )
    sample_keys = pa.Table.from_pylist(
        [row.asDict() for row in sampled_rows], to_arrow_schema(distinct_df.schema)
    )
    sample_keys = broadcast(docs.sparkSession.createDataFrame(sample_keys))
    sample_df = (
        texts_df.join(sample_keys, "draw")
        .select("draw", "text", "toxic")
        .dropDuplicates(["draw"])
    )
    return sample_df, (class_counts.get(True, 0) + 0.25) / (
        sum(class_counts.values()) + 1
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` in [0, 1], and `predicted` (1 if score >= 0.5) for each row.

    The score depends only on `text`, which is read in full, so a toxic span counts at any position.
    Null texts and texts without words score 0, and identical texts get the same score. Each input
    row produces one output row regardless of its id, so empty input returns no rows. Other columns
    are ignored.
    """
    scored_df = _with_score(select_id_and_text(docs), model)
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop the rows of `docs` that `score_toxicity` predicts as toxic, preserving all columns."""
    scored_df = _with_score(docs.select(build_row_struct(), "text"), model)
    return scored_df.where(col("score") < TOXICITY_THRESHOLD).select("row.*")


def fit_model(
    texts: pa.Array, is_toxic: np.ndarray, toxic_rate: float, window_words: int
) -> ToxicityModel:
    """Train on labelled texts and calibrate for a corpus with a toxic fraction of `toxic_rate`."""
    class_specs = (~is_toxic, *NON_TOXIC_SUPPORT), (is_toxic, *TOXIC_SUPPORT)
    trainers = [
        DictionaryTrainer(texts.filter(class_mask)) for class_mask, _, _ in class_specs
    ]

    def train_dictionaries(train_mask: np.ndarray) -> list[bytes]:
        return [
            trainer.train(
                max(min_count, min_fraction * train_mask[class_mask].sum()),
                train_mask[class_mask],
            )
            for trainer, (class_mask, min_count, min_fraction) in zip(
                trainers, class_specs
            )
        ]

    dictionaries = train_dictionaries(np.ones(len(is_toxic), bool))
    if is_toxic.all() or not is_toxic.any():
        log_odds = math.log(toxic_rate / (1 - toxic_rate))
        return ToxicityModel(
            *dictionaries, window_words, [0.0] * _NUM_SAVINGS_BINS, 0.0, log_odds
        )

    fold_ids = (
        np.where(is_toxic, np.cumsum(is_toxic), np.cumsum(~is_toxic)) % _NUM_FOLDS
    )
    out_of_fold = [
        WindowCompressionScorer(
            *train_dictionaries(train_mask), window_words
        ).saving_classes(texts.filter(~train_mask))
        for train_mask in (
            fold_ids != holdout_fold for holdout_fold in range(_NUM_FOLDS)
        )
    ]
    bins, window_counts = map(np.concatenate, zip(*out_of_fold))
    is_toxic = is_toxic[np.argsort(fold_ids, kind="stable")]
    evidence = _bin_log_likelihood_ratios(bins, np.repeat(is_toxic, window_counts))
    weights = np.where(
        is_toxic, toxic_rate / is_toxic.mean(), (1 - toxic_rate) / (1 - is_toxic.mean())
    )
    coefs = _fit_logistic(
        _aggregate_text_evidence(evidence[bins], window_counts), is_toxic, weights
    )
    return ToxicityModel(*dictionaries, window_words, evidence.tolist(), *coefs)


def _with_score(df: DataFrame, model: ToxicityModel) -> DataFrame:
    def make_batch_scorer():
        score_texts = model.scorer()
        return lambda texts: [score_texts(_sanitize_utf8(texts))]

    return map_slices(df, "text", make_batch_scorer, "score double")


def _sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Sanitize invalid UTF-8, which Spark strings allow but Arrow's string functions reject."""
    return pa.array(decoded(texts), pa.string())


def _bin_log_likelihood_ratios(bins: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Return each bin's smoothed log-likelihood ratio, forced to be non-decreasing in savings."""
    counts = np.stack(
        [
            np.bincount(bins[mask], minlength=_NUM_SAVINGS_BINS)
            for mask in (~is_toxic, is_toxic)
        ]
    )
    pooled_rates = (counts.sum(axis=0) + 1) / (len(bins) + _NUM_SAVINGS_BINS)
    rates = (
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1) + pooled_rates / 100
    )
    evidence = np.log(rates[1] / rates[0])
    evidence[0] = evidence[:2].min()
    return np.maximum.accumulate(evidence)


def _aggregate_text_evidence(
    window_evidence: np.ndarray, window_counts: np.ndarray
) -> np.ndarray:
    """Return the arcsinh of each text's total evidence, or of its maximum span sum if greater.

    Longer texts have more candidate spans, so the span sum is penalized for the number of spans.
    """
    result = np.zeros(len(window_counts))
    for text_idx, evidence in enumerate(
        np.split(window_evidence, counts_to_offsets(window_counts)[1:-1])
    ):
        if len(evidence):
            prefix_sums = np.concatenate([[0], np.cumsum(evidence)])
            max_span_sum = (prefix_sums - np.minimum.accumulate(prefix_sums)).max()
            result[text_idx] = max(
                prefix_sums[-1], max_span_sum - 2 * math.log(len(evidence) + 1)
            )
    return np.arcsinh(result)


def _fit_logistic(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit slope and intercept by Newton's method; an L2 penalty bounds them on separable data."""
    design = np.stack([x, np.ones(len(x))], axis=1)
    coefs = np.zeros(2)
    ridge = np.diag([1.0, 0.01])
    for _ in range(50):
        p = _sigmoid(design @ coefs)
        hessian = (design.T * (weights * p * (1 - p))) @ design + ridge
        coefs += np.linalg.solve(
            hessian, design.T @ (weights * (y - p)) - ridge @ coefs
        )
    return float(coefs[0]), float(coefs[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)

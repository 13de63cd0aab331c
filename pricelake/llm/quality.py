"""Quality filtering with two fixed rules and robust outlier detection per language and source.

Four text statistics are transformed to be roughly symmetric. Every document that passes the fixed
rules is binned into a fixed grid over these features, so the estimate covers all documents while a
task only processes cell counts. Three features are ratios and one is a logarithm, so a group has at
most 430 x 26 x 11 x 8 cells regardless of its size.
"""

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    lit,
    log,
    rint,
    sqrt,
    to_json,
    when,
    xxhash64,
)

from pricelake.llm import mcd
from pricelake.llm.batches import factorize_values, map_slices, sum_segments
from pricelake.llm.rows import ROW_KEY_COLUMNS, row_key, materialize, build_row_struct
from pricelake.llm.words import WORD_PATTERN, Words
from pricelake.operators.skew import skew_aware_join

STATISTIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
]
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_FEATURE_COLUMNS = [f"x{axis}" for axis in range(mcd.DIMENSIONS)]
_CENTRE_COLUMNS = [f"centre{axis}" for axis in range(mcd.DIMENSIONS)]
_WHITENING_COLUMNS = {
    (i, j): f"w{i}{j}" for i in range(mcd.DIMENSIONS) for j in range(i + 1)
}


def evaluate_quality(
    docs_df: DataFrame, support: float = 0.75, level: float = 0.9999
) -> DataFrame:
    """Return `doc_id`, the `STATISTIC_COLUMNS`, `base_failed`, `distance` and `kept` for each row.

    A text fails the fixed rules if it has fewer than `MIN_WORDS` words or over half of its words are
    in repeated trigrams. Other texts get a Mahalanobis `distance` from a minimum covariance
    determinant (MCD) estimate, fitted per `lang` and `source` with support fraction `support`. They
    are kept unless the squared distance exceeds the chi-square quantile at `level`. Texts are
    deduplicated before fitting so that duplicates cannot bias the estimate.

    A null or empty text has all statistics equal to 0 and fails. Texts may have any length. A null
    `lang` or `source` is treated as a regular value, and a group of up to five texts has no outliers.
    Each input row produces one output row regardless of its id, so an empty input returns an empty
    result. Within a group, equal statistics produce equal verdicts. Other columns are ignored.
    """
    return _compute_quality_verdicts(docs_df, support, level).drop(*ROW_KEY_COLUMNS)


def drop_low_quality(
    docs_df: DataFrame, support: float = 0.75, level: float = 0.9999
) -> DataFrame:
    """Return the rows of `docs_df` that pass `evaluate_quality`, with all their columns."""
    rejected_df = (
        _compute_quality_verdicts(docs_df, support, level)
        .where(~col("kept"))
        .select(ROW_KEY_COLUMNS)
        .distinct()
    )
    keyed_df = docs_df.select(build_row_struct(), *row_key("text", _build_group_key()))
    return skew_aware_join(keyed_df, rejected_df, ROW_KEY_COLUMNS, "left_anti").select(
        "row.*"
    )


def text_statistics(texts: pa.Array) -> list[np.ndarray]:
    """Compute the `STATISTIC_COLUMNS` for each text.

    `word_chars` counts code points in words, and `n_symbols` counts occurrences of `SYMBOLS`.
    `n_lines` counts lines containing a word, and `n_dup_lines` counts those that duplicate an earlier
    line. `n_repeat_words` counts words in trigrams that occur more than once in the text.
    """
    words = Words.of(texts)
    byte_offsets = words.starts[words.bounds]
    word_chars = sum_segments(words.data & 0xC0 != 0x80, byte_offsets) - words.counts
    n_symbols = sum_segments(np.isin(words.data, list(SYMBOLS)), byte_offsets)
    n_lines, n_distinct_lines = _count_lines(texts)
    n_repeat_words = sum_segments(
        words.covered(_flag_repeated_trigrams(words), 3), words.bounds
    )
    return [
        words.counts,
        word_chars,
        n_symbols,
        n_lines - n_distinct_lines,
        n_repeat_words,
        n_lines,
    ]


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines_per_text = pc.split_pattern(texts.cast(pa.large_binary()), "\n")
    lines = lines_per_text.flatten()
    has_word = pc.match_substring_regex(lines, WORD_PATTERN)
    text_indices = pc.list_parent_indices(lines_per_text).filter(has_word).to_numpy()
    line_codes = factorize_values(lines.filter(has_word))
    _, unique_indices = np.unique(
        text_indices * len(lines) + line_codes, return_index=True
    )
    return tuple(
        np.bincount(indices, minlength=len(texts))
        for indices in (text_indices, text_indices[unique_indices])
    )


def _flag_repeated_trigrams(words: Words) -> np.ndarray:
    """Flag each word that starts a trigram occurring more than once in the same text."""
    word_codes = factorize_values(words.array())
    starts = np.flatnonzero(words.window_starts(3))
    ngram_codes = words.positions()[0][starts]
    for offset in range(3):
        ngram_codes = factorize_values(
            ngram_codes * len(word_codes) + word_codes[starts + offset]
        )
        is_duplicate = np.bincount(ngram_codes)[ngram_codes] > 1
        starts = starts[is_duplicate]
        ngram_codes = ngram_codes[is_duplicate]
    repeated_mask = np.zeros(len(word_codes), bool)
    repeated_mask[starts] = True
    return repeated_mask


def _build_group_key() -> Column:
    return to_json(array(col("lang").cast("string"), col("source").cast("string")))


def _build_feature_columns() -> list[Column]:
    """Return the transformed statistics, each scaled by its smallest meaningful difference."""
    n_words = greatest("n_words", lit(1))
    log_word_length = log(greatest(col("word_chars") / n_words, lit(1.0)))
    symbol_ratio = col("n_symbols") / greatest("word_chars", lit(1))
    dup_line_ratio = col("n_dup_lines") / (col("n_lines") + 2)
    return [
        log_word_length / 0.05,
        sqrt(symbol_ratio) / 0.04,
        dup_line_ratio / 0.1,
        col("n_repeat_words") / n_words / 0.07,
    ]


def _compute_quality_verdicts(
    docs_df: DataFrame, support: float, level: float
) -> DataFrame:
    if not (0.5 <= support <= 1 and 0 < level < 1):
        raise ValueError("support must be from 0.5 to 1, and level between 0 and 1")
    texts_df = docs_df.select(
        col("doc_id").cast("long"),
        *row_key("text", _build_group_key()),
        _build_group_key().alias("group"),
        xxhash64("text").alias("text_hash"),
        "text",
    )
    stats_schema = ", ".join(f"{name} long" for name in STATISTIC_COLUMNS)
    stats_df = materialize(
        map_slices(texts_df, "text", lambda: text_statistics, stats_schema)
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | too_repetitive
    features_df = stats_df.withColumns(
        dict(zip(_FEATURE_COLUMNS, _build_feature_columns()))
    )

    models_df = _fit_groups(features_df.where(~base_failed), support)
    distance = when(~base_failed, _mahalanobis_distance())
    is_kept = ~base_failed & (distance <= mcd.chi_square_quantile(level) ** 0.5)
    verdict_cols = [
        base_failed.alias("base_failed"),
        distance.alias("distance"),
        is_kept.alias("kept"),
    ]
    joined_df = skew_aware_join(features_df, models_df, ["group"], "left")
    return joined_df.select(
        *ROW_KEY_COLUMNS, "doc_id", *STATISTIC_COLUMNS, *verdict_cols
    )


def _mahalanobis_distance() -> Column:
    deviations = [
        col(feature) - col(centre)
        for feature, centre in zip(_FEATURE_COLUMNS, _CENTRE_COLUMNS)
    ]
    whitened = [
        reduce(
            add, [col(_WHITENING_COLUMNS[i, j]) * deviations[j] for j in range(i + 1)]
        )
        for i in range(mcd.DIMENSIONS)
    ]
    return sqrt(reduce(add, [value * value for value in whitened]))


def _fit_groups(features_df: DataFrame, support: float) -> DataFrame:
    """Fit a robust MCD estimate for each `group` and return its centre and whitening matrix."""
    model_columns = [*_CENTRE_COLUMNS, *_WHITENING_COLUMNS.values()]

    def fit_group(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by([(feature, "ascending") for feature in _FEATURE_COLUMNS])
        grid = np.stack(
            [cells[feature].to_numpy() for feature in _FEATURE_COLUMNS], axis=1
        )
        estimate = mcd.fit_mcd(grid, cells["count"].to_numpy(), support)
        whitening = estimate.whitening()
        values = [*estimate.centre, *(whitening[index] for index in _WHITENING_COLUMNS)]
        return pa.table(
            {"group": cells["group"][:1]}
            | {n: [v] for n, v in zip(model_columns, values)}
        )

    binned_df = features_df.select(
        "group",
        "text_hash",
        *(rint(feature).alias(feature) for feature in _FEATURE_COLUMNS),
    )
    cell_counts_df = binned_df.distinct().groupBy("group", *_FEATURE_COLUMNS).count()
    schema = ", ".join(["group string", *(f"{name} double" for name in model_columns)])
    return cell_counts_df.groupBy("group").applyInArrow(fit_group, schema)

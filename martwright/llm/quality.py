"""Quality filters that reject repetitive documents, using a suffix array over each document's words."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, try_divide, when

from martwright.llm.ragged import Ragged, Spans, run_start_mask
from martwright.llm.suffixes import lcp_array, nearest_smaller_indices, suffix_array
from martwright.llm.texts import Columns, Words, is_word_byte, with_text_metrics

# The characters that count as symbols.
SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_maximal_repeats long,
    longest_repeat long, covered_chars long, repeat_spans array<struct<start: long, end: long>>"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for a document. Lengths are in words, and a value equal to a threshold passes."""

    min_words: int = 20
    window_words: int = 8
    max_window_percent: int = 30
    min_repeat: int = 5
    max_covered_fraction: float = 0.4
    max_repeat: int = 250


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add repetition metrics and a pass/fail result to each document. Words are split on ASCII whitespace.

    The base rules set ``base_failed`` if there are too few words (``n_words``), or too many of them fall in a repeated
    n-gram of ``window_words`` words (``n_repeat_words``). ``word_chars``, ``n_symbols`` and ``n_dup_lines`` (non-blank
    lines that duplicate an earlier line) are also reported.

    The repetition rules use maximal repeats: sequences of at least ``min_repeat`` words that occur more than once and
    cannot be extended in either direction without losing an occurrence. ``repeat_spans`` is the union of all their
    occurrences, as word positions. These rules limit ``covered_fraction``, the fraction of ``word_chars`` in those
    spans, and ``longest_repeat``. ``reject_reason`` is the first failed rule, and ``kept`` is true if none failed.

    A null or empty text gets zero metrics and is rejected as too short. Rows are evaluated independently, with no shuffle.
    """
    too_short = col("n_words") < rules.min_words
    exceeds_window_limit = 100 * col("n_repeat_words") > rules.max_window_percent * col(
        "n_words"
    )
    covered_fraction = coalesce(try_divide("covered_chars", "word_chars"), lit(0.0))
    reject_reason = (
        when(too_short, "too_few_words")
        .when(exceeds_window_limit, "repeated_windows")
        .when(covered_fraction > rules.max_covered_fraction, "covered_by_repeats")
        .when(col("longest_repeat") > rules.max_repeat, "long_repeat")
    )
    return with_text_metrics(
        docs, partial(measure_repetition, rules=rules), _METRICS_SCHEMA
    ).withColumns(
        {
            "covered_fraction": covered_fraction,
            "base_failed": too_short | exceeds_window_limit,
            "reject_reason": reject_reason,
            "kept": reject_reason.isNull(),
        }
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, preserving the input schema."""
    return (
        evaluate_quality(docs.select(struct("*").alias("row"), "text"), rules)
        .where("kept")
        .select("row.*")
    )


def measure_repetition(texts: pa.Array, rules: QualityRules) -> Columns:
    """Compute the ``evaluate_quality`` metrics for one batch of texts."""
    text_bytes = Ragged.of_bytes(texts)
    words = Words.of(text_bytes, is_word_byte(text_bytes.values))
    continuation_positions = np.flatnonzero((text_bytes.values & 0xC0) == 0x80)
    extra_bytes = np.bincount(
        np.searchsorted(words.end, continuation_positions, side="right"),
        minlength=len(words.end),
    )
    char_offsets = np.append(0, np.cumsum(words.end - words.start - extra_bytes))

    repeats, n_repeats = maximal_repeats(
        words.ids, min(rules.min_repeat, rules.window_words), rules.min_repeat
    )
    lengths = repeats.end - repeats.start
    longest = np.zeros(len(text_bytes), np.int64)
    np.maximum.at(longest, repeats.row, lengths * (lengths >= rules.min_repeat))

    def merge_repeats(min_length: int) -> Spans:
        mask = lengths >= min_length
        return Spans(repeats.row[mask], repeats.start[mask], repeats.end[mask]).union()

    def sum_by_row(spans: Spans, sizes: np.ndarray) -> np.ndarray:
        return np.bincount(spans.row, sizes, len(text_bytes)).astype(np.int64)

    window_spans = merge_repeats(rules.window_words)
    repeat_spans = merge_repeats(rules.min_repeat)
    return {
        "n_words": words.ids.lengths(),
        "word_chars": np.diff(char_offsets[words.ids.bounds]),
        "n_symbols": text_bytes.count(
            np.isin(np.arange(256), list(SYMBOLS)).take(text_bytes.values)
        ),
        "n_dup_lines": [
            _count_duplicate_lines(row.tobytes()) for row in text_bytes.rows()
        ],
        "n_repeat_words": sum_by_row(
            window_spans, window_spans.end - window_spans.start
        ),
        "n_maximal_repeats": n_repeats,
        "longest_repeat": longest,
        "covered_chars": sum_by_row(
            repeat_spans,
            char_offsets[repeat_spans.end] - char_offsets[repeat_spans.start],
        ),
        "repeat_spans": repeat_spans.to_lists(words.ids.bounds[:-1]),
    }


def maximal_repeats(
    words: Ragged, min_length: int, min_counted_length: int
) -> tuple[Spans, np.ndarray]:
    """Return each row's maximal repeat occurrences and its count of repeats of at least ``min_counted_length`` words.

    The suffixes that start with a given repeat form an LCP interval of the suffix array. The repeat is maximal if they
    are not all preceded by the same word. Each suffix reports only the intervals that it shares with its two
    neighbours. Any other occurrence is contained in one of these, so the union is unchanged and the output size stays
    linear.
    """
    # Give each row its own alphabet and sentinel, so one suffix array covers the batch and no match crosses rows.
    sentinels = np.arange(len(words)) * (int(words.values.max(initial=0)) + 2)
    tokens = Ragged(
        np.insert(
            sentinels[words.owners()] + words.values + 1, words.bounds[1:], sentinels
        ),
        words.bounds + np.arange(len(words) + 1),
    )
    suffixes = suffix_array(tokens.values)
    lcp = lcp_array(tokens.values, suffixes)

    ranks = np.flatnonzero(lcp >= min_length)
    interval_start, interval_end = nearest_smaller_indices(lcp, ranks)
    left_context_runs = np.cumsum(run_start_mask(tokens.values[suffixes - 1]))
    is_maximal = left_context_runs[interval_end - 1] > left_context_runs[interval_start]
    ranks = ranks[is_maximal]
    interval_start = interval_start[is_maximal]

    interval_keys = np.unique(
        (interval_start * len(suffixes) + lcp[ranks])[lcp[ranks] >= min_counted_length]
    )
    counts = np.bincount(
        tokens.owners_at(suffixes[interval_keys // len(suffixes)]), minlength=len(words)
    )
    starts = np.concatenate((suffixes[ranks - 1], suffixes[ranks]))
    rows = tokens.owners_at(starts)
    return Spans(rows, starts - rows, starts - rows + np.tile(lcp[ranks], 2)), counts


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))

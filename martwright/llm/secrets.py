"""Detect and redact credentials in text by regex pattern and by entropy, using only Spark SQL expressions."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_letters, ascii_uppercase, digits, hexdigits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_repeat,
    array_sort,
    call_function,
    coalesce,
    col,
    concat,
    decode,
    encode,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from martwright.llm.texts import text_of


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose match is a secret if capture group ``group`` has at least ``min_chars`` characters.

    The group must extend to the end of the match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule: a run of ``alphabet`` is a secret if any ``window``-character substring reaches ``min_bits``."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def pattern(self) -> str:
        """Regex matching maximal runs of at least ``window`` characters from the alphabet."""
        escaped_chars = "".join(
            f"\\x{{{ord(character):x}}}" for character in self.alphabet
        )
        return f"[{escaped_chars}]{{{self.window},}}"


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# Each threshold is two to three standard deviations below the mean entropy of a window of random characters.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", hexdigits, 24, 3.0),
    CharacterClass("entropy_upper", ascii_uppercase + digits, 32, 3.85),
    CharacterClass("entropy_mixed", ascii_letters + digits + "+/_-", 32, 4.25),
)

# One word of an identifier or path: lowercase letters with up to four leading capitals, or all capitals.
_WORD_PATTERN = r"(?:[A-Z]{0,4}[a-z]{3,24}+|[A-Z]?[a-z]{2}|(?<![A-Za-z])[a-z])(?![a-z])|[A-Z]{1,24}+(?![A-Za-z])"

# Known false positives: substrings that have high entropy but are not secrets.
ALLOW_LIST = (
    r"^[0-9]+$",  # numbers
    rf"^(?:{_WORD_PATTERN}|[/_-])++$",  # words, identifiers and paths
    r"^[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",  # UUIDs
    r"^sha(?:1|256|384|512)-.*",  # integrity digests
    r"^(?:iVBORw0KGgo|/9j/|R0lGOD).*",  # PNG, JPEG and GIF images in Base64
    r"(?i:example|placeholder|abcdefgh(?:ijklmnopqrstuvwxyz)?|01234567(?:89)?)",  # samples from documentation
)

# Sums of c * log2(c) are stored in fixed point at this scale, so incremental updates accumulate no rounding error.
_FIXED_POINT_SCALE = 1 << 32


def scan_secrets(
    docs: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a ``secrets`` column with each text's ``secret_spans``, empty for null or empty text. Requires no shuffle."""
    return docs.withColumn("secrets", secret_spans(text_of(), char_classes, allow_list))


def redact_secrets(
    docs: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret in ``text`` with ``marker``, merging overlapping or adjacent secrets into one.

    For assignments, only the value is redacted. No rows are dropped, and null or secret-free text is left unchanged.
    """

    def redact(spans: Column) -> Column:
        return when(size(spans) > 0, _redact_spans(text_of(), spans, marker)).otherwise(
            col("text")
        )

    return docs.withColumn(
        "text",
        _evaluate_once(secret_spans(text_of(), char_classes, allow_list), redact),
    )


def secret_spans(
    text: Column,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return the secrets in a text as an array of ``struct<kind, start, end, value_start, entropy>``.

    Positions are zero-based code point offsets, and ``end`` is exclusive. Each kind is matched independently, leftmost
    first and without overlaps; spans are sorted by start, then by kind in declaration order. ``entropy`` is the maximum
    over all windows, or null for pattern matches. Only windows that overlap an ``allow_list`` match are ignored, so an
    allowed word cannot mask an adjacent key. The allow list never suppresses ``SECRET_PATTERNS`` matches.
    """

    def find_spans(bound_text: Column) -> Column:
        spans_by_kind = [
            _find_pattern_spans(bound_text, rule) for rule in SECRET_PATTERNS
        ] + [
            _find_high_entropy_spans(bound_text, char_class, allow_list)
            for char_class in char_classes
        ]
        # The sort is stable, so spans with the same start stay ordered by kind.
        return array_sort(
            concat(*spans_by_kind), lambda left, right: left["start"] - right["start"]
        )

    return _evaluate_once(text, find_spans)


def max_window_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over sliding windows of a run of ``char_class``.

    A window of w characters with counts c has entropy log2(w) - sum(c * log2(c)) / w. Sliding it changes only two
    counts, so each step updates the counts and the sum incrementally instead of recounting the window.
    """
    window = char_class.window
    weights = lit(
        [
            0,
            *(
                round(c * math.log2(c) * _FIXED_POINT_SCALE)
                for c in range(1, window + 1)
            ),
        ]
    ).cast("array<long>")

    def update_count(state: Column, symbol: Column, delta: int) -> Column:
        old_count = get(state["counts"], symbol)
        counts = transform(
            state["counts"],
            lambda count, i: count + when(i == symbol, delta).otherwise(0),
        )
        weight = (
            state["weight"] + get(weights, old_count + delta) - get(weights, old_count)
        )
        return struct(
            counts.alias("counts"),
            weight.alias("weight"),
            state["least"].alias("least"),
        )

    def find_min_weight(symbols: Column) -> Column:
        def slide_window(state: Column, index: Column) -> Column:
            after_removal = when(
                index >= window, update_count(state, get(symbols, index - window), -1)
            ).otherwise(state)
            after_insertion = _evaluate_once(
                after_removal, lambda s: update_count(s, get(symbols, index), 1)
            )
            is_full = index >= window - 1
            return _evaluate_once(
                after_insertion,
                lambda s: s.withField(
                    "least", least(s["least"], when(is_full, s["weight"]))
                ),
            )

        initial_state = struct(
            array_repeat(lit(0), len(char_class.alphabet)).alias("counts"),
            lit(0).cast("long").alias("weight"),
            lit(None).cast("long").alias("least"),
        )
        return aggregate(
            sequence(lit(0), size(symbols) - 1), initial_state, slide_window
        )["least"]

    symbols = transform(
        split(candidate, ""), lambda char: position(char, lit(char_class.alphabet)) - 1
    )
    return math.log2(window) - _evaluate_once(symbols, find_min_weight) / (
        _FIXED_POINT_SCALE * window
    )


def _find_pattern_spans(text: Column, rule: SecretPattern) -> Column:
    def to_span(match: Column, end: Column) -> Column:
        secret = (
            regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        return _span_struct(
            rule.kind, end - length(match), end, end - length(secret), lit(None)
        )

    spans = _map_matches(text, rule.pattern, to_span)
    return F.filter(
        spans, lambda span: span["end"] - span["value_start"] >= rule.min_chars
    )


def _find_high_entropy_spans(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    def to_span(match: Column, end: Column) -> Column:
        segments = (
            split(match, "|".join(f"(?:{pattern})" for pattern in allow_list))
            if allow_list
            else F.array(match)
        )
        candidates = F.filter(
            segments, lambda segment: length(segment) >= char_class.window
        )
        start = end - length(match)
        entropies = transform(
            candidates, lambda segment: max_window_entropy(segment, char_class)
        )
        return _span_struct(char_class.kind, start, end, start, array_max(entropies))

    return F.filter(
        _map_matches(text, char_class.pattern, to_span),
        lambda span: span["entropy"] >= char_class.min_bits,
    )


def _span_struct(
    kind: str, start: Column, end: Column, value_start: Column, entropy: Column
) -> Column:
    return struct(
        lit(kind).alias("kind"),
        start.alias("start"),
        end.alias("end"),
        value_start.alias("value_start"),
        entropy.cast("double").alias("entropy"),
    )


def _map_matches(
    text: Column, pattern: str, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(match, end)`` to every regex match.

    Spark does not return match offsets, so they are computed as a running sum of gap and match lengths.
    """

    def map_with_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        ends = _prefix_scan(
            lengths, lambda total, previous: total + coalesce(previous, lit(0))
        )
        return when(size(matches) > 0, zip_with(matches, ends, func)).otherwise(
            F.array()
        )

    return _evaluate_once(regexp_extract_all(text, lit(pattern), 0), map_with_offsets)


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace the values of one or more spans with ``marker``. The text is sliced as UTF-32 for constant-time indexing."""
    value_ranges = transform(
        spans,
        lambda span: struct(
            span["value_start"].alias("start"), span["end"].alias("end")
        ),
    )

    def assemble(utf32: Column, starts: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one to preserve any in the text.
            return decode(
                concat(
                    lit(b"\0\0\xfe\xff"), utf32.substr(4 * start + 1, 4 * (end - start))
                ),
                "UTF-32",
            )

        def emit_gap_and_marker(start: Column, index: Column) -> Column:
            previous_end = coalesce(get(max_ends, index - 1), lit(0))
            return when(
                (index == 0) | (start > previous_end),
                concat(slice_text(previous_end, start), lit(marker)),
            )

        return concat(
            array_join(transform(starts, emit_gap_and_marker), ""),
            slice_text(array_max(max_ends), length(text)),
        )

    def redact_ranges(sorted_ranges: Column) -> Column:
        inputs = struct(
            encode(text, "UTF-32").alias("wide"),
            sorted_ranges["start"].alias("starts"),
            _prefix_scan(sorted_ranges["end"], greatest).alias("reach"),
        )
        return _evaluate_once(
            inputs, lambda args: assemble(args["wide"], args["starts"], args["reach"])
        )

    return _evaluate_once(sort_array(value_ranges), redact_ranges)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of a non-empty array in log n passes, doubling the stride each time (Hillis-Steele).

    A single pass that appends to an array would copy it at every step. ``combine`` receives null for positions before
    the first element.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(acc, lambda x, i: combine(x, get(acc, i - stride)))

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array)).cast("int")), array, scan_step
        )

    return _evaluate_once(values, scan)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it at every reference."""
    return transform(F.array(value), func)[0]

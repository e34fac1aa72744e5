"""Build a sharded BM25 index of a test set on the executors, and search a shard with a batch of texts."""

import math
import pickle
import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from martwright.llm.bm25 import Bm25Index, Collection
from martwright.llm.ragged import Ragged, ragged_ranges, splitmix64
from martwright.llm.texts import Words, code_points, ngram_hashes, text_of, translate
from martwright.runtime import materialize

# Target bytes of item text per shard. The resulting index is about 12 times this size.
SHARD_BYTES = 2 << 20

MATCH_SCHEMA = "item_id long, score double, question_overlap double, answer_overlap double, leaked boolean"

# Scripts written without spaces: Thai, Lao, Tibetan, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPT_PATTERN = re.compile("[฀-႟ក-៿぀-ヿ㐀-鿿豈-﫿\U00020000-\U0003ffff]")


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for detecting a test item in a document. Words are case-insensitive runs of letters, marks and digits.

    Documents are split into passages of twice ``stride_words`` words, starting ``stride_words`` apart. Items are
    indexed in segments of at most ``stride_words`` words, so any segment in a document fits entirely in some passage.
    A term is an n-gram of ``term_words`` words, or the whole item if it is shorter; bigrams keep the posting lists
    short. A segment is retrieved if a passage reaches ``min_score`` times the segment's BM25 score against itself.

    An item has leaked if at least ``min_overlap`` of its question's words, and of its answer's if it has one, are
    covered by n-grams of ``run_words`` words found in the passage or its surrounding context. An item of at most
    ``exact_words`` words could overlap by chance, so it requires an exact match. In scripts without spaces, each
    character counts as a word.
    """

    stride_words: int = 64
    term_words: int = 2
    min_score: float = 0.35
    run_words: int = 3
    min_overlap: float = 0.6
    exact_words: int = 4


@dataclass(frozen=True)
class Shard:
    """A BM25 index of item segments.

    ``items`` maps each segment to its item, and ``parts`` holds word hashes in alternating question and answer rows.
    """

    index: Bm25Index
    parts: Ragged
    items: np.ndarray
    ids: list[int | None]

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        """Deserialize a shard from the ``content`` column returned by ``build_shards``."""
        fields = pickle.loads(content)
        return cls(
            Bm25Index(**fields["index"]),
            Ragged(**fields["parts"]),
            fields["items"],
            fields["ids"],
        )

    def matches(
        self, words: Ragged, rule: ContaminationRule
    ) -> Iterator[tuple[int, tuple]]:
        """Yield the text index and a ``MATCH_SCHEMA`` tuple for each retrieved item, using its best passage."""
        best_matches = {}
        for row, start, segment, score in self._retrieve(words, rule):
            item = int(self.items[segment])
            question, answer = (
                self.parts.row(2 * item).tolist(),
                self.parts.row(2 * item + 1).tolist(),
            )
            n_words = len(question) + len(answer)
            context = words.row(row)[
                max(start - n_words, 0) : start + 2 * rule.stride_words + n_words
            ].tolist()
            overlaps = [
                ngram_overlap(part, context, rule.run_words)
                for part in (question, answer)
            ]
            lowest_overlap = min(overlap for overlap in overlaps if overlap is not None)
            is_short = n_words <= rule.exact_words
            leaked = (
                (*question, *answer) in _ngram_set(context, n_words)
                if is_short
                else lowest_overlap >= rule.min_overlap
            )
            rank_key = leaked, lowest_overlap, score, -start
            if (row, item) not in best_matches or rank_key > best_matches[row, item][0]:
                best_matches[row, item] = rank_key, (
                    self.ids[item],
                    score,
                    *overlaps,
                    leaked,
                )
        return ((row, match) for (row, _), (_, match) in best_matches.items())

    def _retrieve(
        self, words: Ragged, rule: ContaminationRule
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, passage word offset, segment, score) per hit. Each term falls in two passages."""
        passage_counts = np.maximum(-(-words.lengths() // rule.stride_words) - 1, 1)
        passages = ragged_ranges(np.zeros_like(passage_counts), passage_counts)
        query_ids = []
        query_terms = []
        for ngram_size in np.union1d(
            np.diff(self.parts.bounds[::2])[self.items].clip(max=rule.term_words),
            rule.term_words,
        ):
            ngrams = term_hashes(words, ngram_size, rule)
            term_ids = self.index.term_numbers(ngrams.values)
            positions = np.flatnonzero(term_ids >= 0)
            rows = ngrams.owners_at(positions)
            stride_indices = (positions - ngrams.bounds[rows]) // rule.stride_words
            query_ids += [
                passages.bounds[rows]
                + np.clip(stride_indices - lag, 0, passage_counts[rows] - 1)
                for lag in (0, 1)
            ]
            query_terms += [term_ids[positions]] * 2
        passage_rows = passages.owners()
        for passage, segment, score in self.index.search(
            np.concatenate(query_ids), np.concatenate(query_terms), rule.min_score
        ):
            yield passage_rows[passage], passages.values[
                passage
            ] * rule.stride_words, segment, score


def build_shards(
    items: DataFrame, rule: ContaminationRule, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Materialize one row per ``shard`` with its ``content`` and ``size``. Term statistics are global across shards."""

    def count_terms(shard_items: pa.Table) -> pa.Table:
        shard_stats = Collection.of(_split_item_segments(shard_items, rule)[-1])
        totals = {
            "shard": shard_items["shard"][0].as_py(),
            "entries": shard_stats.entries,
            "length": shard_stats.length,
        }
        constant_columns = {
            name: np.full(len(shard_stats.terms), total)
            for name, total in totals.items()
        }
        return pa.table(
            constant_columns
            | {"term": shard_stats.terms.view(np.int64), "holders": shard_stats.holders}
        )

    def build_shard(shard_items: pa.Table, term_stats: pa.Table) -> pa.Table:
        terms, order = np.unique(
            term_stats["term"].to_numpy().view(np.uint64), return_index=True
        )
        parts, item_indices, segments = _split_item_segments(shard_items, rule)
        global_stats = Collection(
            n_segments, total_length, terms, term_stats["holders"].to_numpy()[order]
        )
        shard = Shard(
            Bm25Index.of(segments, part_of=global_stats),
            parts,
            item_indices,
            shard_items["item_id"].to_pylist(),
        )
        content = pickle.dumps(asdict(shard))
        return pa.table(
            {
                "shard": shard_items["shard"][:1],
                "size": [len(content)],
                "content": [content],
            }
        )

    text_cols = [text_of(part).alias(part) for part in ("question", "answer")]
    items = items.select(col("item_id").cast("long"), *text_cols)
    total_bytes = (
        items.agg(F.sum(octet_length("question") + octet_length("answer") + 8)).first()[
            0
        ]
        or 1
    )
    shard_id = pmod(xxhash64(*items.columns), lit(math.ceil(total_bytes / shard_bytes)))
    items_by_shard = (
        items.withColumn("shard", shard_id)
        .repartition("shard")
        .distinct()
        .groupBy("shard")
    )
    term_counts = items_by_shard.applyInArrow(
        count_terms, "shard long, entries long, length long, term long, holders long"
    )
    # A term has at most one row per shard.
    term_counts = materialize(
        term_counts.withColumn(
            "holders", F.sum("holders").over(Window.partitionBy("term"))
        )
    )
    n_segments, total_length = (
        term_counts.dropDuplicates(["shard"])
        .agg(F.sum("entries"), F.sum("length"))
        .fillna(0)
        .first()
    )
    return materialize(
        items_by_shard.cogroup(term_counts.groupBy("shard")).applyInArrow(
            build_shard, "shard long, size long, content binary"
        )
    )


def word_hashes(texts: Sequence[str]) -> Ragged:
    """Hash the words of each text after NFKC normalization and case folding, ignoring punctuation."""
    normalized = (unicodedata.normalize("NFKC", text).casefold() for text in texts)
    points = code_points(
        [
            text if text.isascii() else _UNSPACED_SCRIPT_PATTERN.sub(r" \g<0> ", text)
            for text in normalized
        ]
    )
    is_word_char = translate(
        points.values,
        lambda character: unicodedata.category(character)[0] in "LMN",
        bool,
    )
    return Words.of(points, is_word_char).hashes()


def term_hashes(words: Ragged, ngram_size: int, rule: ContaminationRule) -> Ragged:
    """Hash each n-gram as an index term. N-grams shorter than ``rule.term_words`` are padded like short items."""
    ngrams = ngram_hashes(words, ngram_size)
    for _ in range(rule.term_words - ngram_size):
        ngrams = Ragged(splitmix64(ngrams.values), ngrams.bounds)
    return ngrams


def ngram_overlap(
    words: list[int], context: list[int], max_ngram_size: int
) -> float | None:
    """Return the fraction of ``words`` covered by n-grams also in ``context``. Short inputs use smaller n-grams."""
    if not words:
        return None
    ngram_size = min(max_ngram_size, (len(words) + 1) // 2)
    context_ngrams = _ngram_set(context, ngram_size)
    starts = (
        start
        for start in range(len(words) - ngram_size + 1)
        if tuple(words[start : start + ngram_size]) in context_ngrams
    )
    return len(
        {start + offset for start in starts for offset in range(ngram_size)}
    ) / len(words)


def _ngram_set(words: list[int], ngram_size: int) -> set[tuple]:
    return set(zip(*(words[offset:] for offset in range(ngram_size))))


def _split_item_segments(
    items: pa.Table, rule: ContaminationRule
) -> tuple[Ragged, np.ndarray, Ragged]:
    """Return the interleaved question and answer word hashes, each segment's item index, and each segment's terms."""
    parts = word_hashes(
        [item[part] for item in items.to_pylist() for part in ("question", "answer")]
    )
    item_words = Ragged(parts.values, parts.bounds[::2])
    lengths = item_words.lengths()
    segment_counts = -(-lengths // rule.stride_words)
    segment_indices = ragged_ranges(np.zeros_like(segment_counts), segment_counts)
    item_indices = segment_indices.owners()
    start, end = (
        item_words.bounds[item_indices]
        + lengths[item_indices]
        * (segment_indices.values + offset)
        // segment_counts[item_indices]
        for offset in (0, 1)
    )
    positions = ragged_ranges(start, end - start)
    segments = Ragged(item_words.values[positions.values], positions.bounds)
    return parts, item_indices, ngram_hashes(segments, rule.term_words)

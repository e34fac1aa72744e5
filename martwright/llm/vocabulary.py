"""The vocabulary and merge rules of a trained byte-level BPE tokenizer."""

import heapq
import json
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from martwright.llm.ragged import Ragged, split_runs

# Fragments up to this many bytes use the vectorized path (one merge per step); longer ones each use a heap.
_SHORT_FRAGMENT_LENGTH = 64


@dataclass(frozen=True)
class Vocabulary:
    """An array-backed tokenizer, small enough to serialize with each task (about 1 MB for 50,000 tokens).

    ``tokens`` maps each token id to its bytes, and ``byte_ids`` maps each single byte to its token id. ``merge_pairs``
    and ``merge_results`` are the merge rules in rank order. ``inner_pairs`` is a mask of which of the 65,536 byte pairs
    occur inside a non-special token.
    """

    tokens: Ragged
    specials: dict[str, int]
    byte_ids: np.ndarray
    merge_pairs: np.ndarray
    merge_results: np.ndarray
    inner_pairs: np.ndarray

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        """Load a local ``tokenizers`` JSON file. Raise ``ValueError`` unless it is plain byte-level BPE."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_bpe(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = spec["model"]["vocab"]
        alphabet = _byte_to_unicode_alphabet()
        to_bytes = str.maketrans(alphabet, bytes(range(256)).decode("latin-1"))
        specials = {added["content"]: added["id"] for added in spec["added_tokens"]}
        bytes_by_id = {
            vocab[token]: token.translate(to_bytes).encode("latin-1")
            for token in vocab.keys() - specials
        }

        regular_tokens = Ragged.of_bytes(pa.array(bytes_by_id.values(), pa.binary()))
        byte_pairs = (
            regular_tokens.values[:-1].astype(np.uint16) << 8
            | regular_tokens.values[1:]
        )
        inner_pairs = (
            np.bincount(
                byte_pairs[np.diff(regular_tokens.owners()) == 0], minlength=1 << 16
            )
            > 0
        )

        bytes_by_id |= {
            token_id: content.encode() for content, token_id in specials.items()
        }
        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in spec["model"]["merges"]
        ]
        return cls(
            Ragged.of_bytes(
                pa.array(
                    [
                        bytes_by_id.get(token_id, b"")
                        for token_id in range(max(bytes_by_id) + 1)
                    ]
                )
            ),
            specials,
            np.array([vocab[char] for char in alphabet]),
            np.array(
                [vocab[left] << 32 | vocab[right] for left, right in rules], np.int64
            ),
            np.array([vocab[left + right] for left, right in rules], np.int32),
            inner_pairs,
        )

    def merge(self, fragments: Ragged) -> Ragged:
        """Encode each fragment as token ids by repeatedly merging the lowest-ranked pair, leftmost first."""
        symbols = Ragged(self.byte_ids[fragments.values], fragments.bounds)
        is_long = symbols.lengths() > _SHORT_FRAGMENT_LENGTH
        fragment_ids = symbols.owners()
        is_short = ~is_long[fragment_ids]
        results = self._merge_together(fragment_ids[is_short], symbols.values[is_short])
        for row in np.flatnonzero(is_long):
            merged = self._merge_alone(symbols.row(row).tolist())
            results.append((np.full(len(merged), row), merged))
        fragment_ids, token_ids = map(np.concatenate, zip(*results))
        ordered_ids = token_ids[np.argsort(fragment_ids, kind="stable")].astype(
            np.int32
        )
        return Ragged.of_lengths(
            ordered_ids, np.bincount(fragment_ids, minlength=len(fragments))
        )

    @cached_property
    def _rank_index(self) -> pd.Index:
        return pd.Index(self.merge_pairs)

    @cached_property
    def _ranks(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.merge_pairs.tolist())}

    def _merge_together(
        self, fragment_ids: np.ndarray, symbols: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Apply vectorized merges and return (fragment ids, token ids) for the fragments completed at each step."""
        no_merge_rank = len(self.merge_pairs)
        results = [(fragment_ids[:0], symbols[:0])]
        while len(symbols):
            fragments = split_runs(fragment_ids)
            ranks = self._rank_index.get_indexer(symbols << 32 | np.roll(symbols, -1))
            ranks[ranks < 0] = ranks[fragments.bounds[1:] - 1] = no_merge_rank
            best_pos = (
                np.minimum.reduceat(
                    ranks << 32 | np.arange(len(ranks)), fragments.bounds[:-1]
                )
                & 0xFFFFFFFF
            )
            can_merge = ranks[best_pos] < no_merge_rank
            is_active = np.repeat(can_merge, fragments.lengths())
            merge_pos = best_pos[can_merge]
            results.append((fragment_ids[~is_active], symbols[~is_active]))
            symbols[merge_pos], is_active[merge_pos + 1] = (
                self.merge_results[ranks[merge_pos]],
                False,
            )
            fragment_ids = fragment_ids[is_active]
            symbols = symbols[is_active]
        return results

    def _merge_alone(self, symbols: list[int]) -> list[int]:
        tombstone = -1
        ranks = self._ranks
        count = len(symbols)
        symbols = [*symbols, tombstone]
        prev_pos = list(range(-1, count))
        next_pos = list(range(1, count + 2))

        def get_rank(pos: int) -> int | None:
            return (
                None
                if symbols[pos] == tombstone
                else ranks.get(symbols[pos] << 32 | symbols[next_pos[pos]])
            )

        heap = sorted(
            (rank, pos) for pos in range(count) if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                symbols[pos], symbols[next_pos[pos]] = (
                    int(self.merge_results[rank]),
                    tombstone,
                )
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    if (rank := get_rank(changed_pos)) is not None:
                        heapq.heappush(heap, (rank, changed_pos))
        return [symbol for symbol in symbols if symbol != tombstone]


def _byte_to_unicode_alphabet() -> str:
    """Return each byte's character in a vocabulary file: itself if visible, else the next code point from U+0100."""
    remapped = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return "".join(
        chr(0x100 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    )


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        == ("BPE", "ByteLevel", True)
        and not (
            spec["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or any(map(model.get, unsupported_options))
        )
        and not any(
            added[option]
            for added in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    )

"""Approximate passage matching under edit distance, using the CGK embedding and bit-sampling LSH.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence: each step emits the
current symbol, and a random bit derived from the step and that symbol decides whether to advance. Walks over similar
sequences resynchronize after each edit, which maps edit distance to Hamming distance. A few sampled steps then form a
locality-sensitive hash (LSH) key (Zhang and Zhang, "EmbedJoin", 2017). Here, symbols are 64-bit word hashes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

from tabfold.llm.arrays import (
    batch_by_weight,
    distinct,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Number of random walks per hash table, one for each bit of a 64-bit hash.
REPETITIONS = 64
SAMPLED_STEPS = 4

# Items up to this multiple of a window width share that width. The longest items are split into several windows.
_SIZE_RATIO = 1.25
_MAX_WINDOW_WIDTH = 64
_WINDOW_BATCH_SIZE = 512
_CANDIDATE_BATCH_SIZE = 1 << 20
_RECALL_TRIALS = 200
_MAX_HASH_TABLES = 64


def window_keys(
    symbols: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    width: int,
    table_idx: int,
) -> np.ndarray:
    """Return one LSH key per repetition for each window ``symbols[start:end]`` of at most ``width`` symbols."""
    rng = np.random.default_rng([width, table_idx])
    # Each stratum spans at least two steps, so that no single symbol contributes to every key.
    num_steps = max(3 * width // 2, 2 * SAMPLED_STEPS)
    step_seeds = rng.integers(0, 2**64, num_steps, np.uint64)
    strata = np.arange(SAMPLED_STEPS + 1) * num_steps // SAMPLED_STEPS
    sampled = rng.integers(strata[:-1], strata[1:], (REPETITIONS, SAMPLED_STEPS))
    repetitions_by_step = [
        np.flatnonzero(row)
        for row in (sampled == np.arange(num_steps)[:, None, None]).any(2)
    ]
    keys = np.tile(rng.integers(0, 2**64, REPETITIONS, np.uint64), (len(starts), 1))

    for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
        covered_positions = distinct(
            concat_ranges(starts[batch], ends[batch] - starts[batch])
        )
        padded = np.concatenate(
            [symbols[covered_positions], np.zeros(num_steps, np.uint64)]
        )
        local_starts = np.searchsorted(covered_positions, starts[batch])[:, None]
        local_ends = local_starts + (ends[batch] - starts[batch])[:, None]
        # Each walk's cursor is position * REPETITIONS + repetition, which is also the index of its random bit.
        cursors = local_starts * REPETITIONS + np.arange(REPETITIONS)
        for seed, repetitions in zip(step_seeds, repetitions_by_step):
            positions = cursors[:, repetitions] // REPETITIONS
            keys[batch, repetitions] = mix64(
                keys[batch, repetitions] + padded[positions] * (positions < local_ends)
            )
            cursors += (
                np.unpackbits(mix64(padded + seed).view(np.uint8))
                * np.uint8(REPETITIONS)
            ).take(cursors)
    return keys


def find_best_substring_match(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to a substring of ``text``, and the first such substring's end.

    Uses the bit-parallel algorithm of Myers (1999), with one bit per pattern symbol.
    """
    masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << (len(pattern) - 1)
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, 1):
        equal = masks.get(symbol, 0) | v_neg
        diag_zero = (((equal & v_pos) + v_pos) ^ v_pos) | equal
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & last_bit) - bool(h_neg & last_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best


def apply_random_edits(
    item: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy of ``item`` with ``num_edits`` substitutions, insertions or deletions at distinct random positions."""
    symbols = item.tolist()
    for position in sorted(
        rng.choice(len(item), num_edits, replace=False), reverse=True
    ):
        new_symbol = int(rng.integers(2**63))
        symbols[position : position + 1] = (
            [new_symbol],
            [new_symbol, symbols[position]],
            [],
        )[rng.integers(3)]
    return np.array(symbols, np.uint64)


@dataclass
class _LengthBucket:
    """Items of similar length, with their window width and hash tables of ``(sorted keys, item indices)``."""

    width: int
    flag: int
    members: list[int] = field(default_factory=list)
    window_edits: int = 0
    tables: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)


class PassageIndex:
    """LSH index for finding text spans whose edit distance to an item is at most ``max_edit_share`` of its length.

    Hash tables are added to each length bucket until it reaches ``target_recall`` on simulated copies with the maximum
    number of edits allowed. Exact copies are always found, and every match is verified by exact edit distance.
    """

    def __init__(
        self, items: Sequence[np.ndarray], max_edit_share: float, target_recall: float
    ) -> None:
        if not (0 <= max_edit_share <= 0.3 and 0 <= target_recall < 1):
            raise ValueError(
                "the share of edits must lie between 0 and 0.3, and the recall below 1"
            )
        self.items = list(items)
        self.edits = [int(max_edit_share * len(item) + 1e-9) for item in items]
        self.pair_flags = np.zeros(32 << sum(map(len, items)).bit_length(), np.uint8)
        self.classes: list[_LengthBucket] = []
        for idx in sorted(range(len(items)), key=lambda idx: len(items[idx])):
            width = min(len(items[idx]), _MAX_WINDOW_WIDTH)
            if not self.classes or width > _SIZE_RATIO * self.classes[-1].width:
                self.classes.append(_LengthBucket(width, 1 << len(self.classes) % 8))
            bucket = self.classes[-1]
            bucket.members.append(idx)
            # By the pigeonhole principle, one of an item's disjoint windows has at most the average number of edits.
            bucket.window_edits = max(
                bucket.window_edits,
                self.edits[idx] // (len(items[idx]) // bucket.width),
            )
            self.pair_flags[self._pair_slots(items[idx])] |= bucket.flag
        for bucket in self.classes:
            self._add_tables(bucket, max_edit_share, target_recall)

    def _pair_slots(self, symbols: np.ndarray) -> np.ndarray:
        hashes = symbols[:-1] * np.uint64(0x9E3779B97F4A7C15) + symbols[1:]
        return (hashes >> np.uint64(65 - len(self.pair_flags).bit_length())).view(
            np.int64
        )

    def _add_tables(
        self, bucket: _LengthBucket, max_edit_share: float, target_recall: float
    ) -> None:
        lengths = np.array([len(self.items[idx]) for idx in bucket.members])
        symbols = np.concatenate([self.items[idx] for idx in bucket.members])
        offsets = lengths_to_offsets(lengths)
        n_windows = -(-lengths // bucket.width)
        starts = np.repeat(offsets[:-1], n_windows) + bucket.width * concat_ranges(
            np.zeros_like(n_windows), n_windows
        )
        starts = np.minimum(starts, np.repeat(offsets[1:], n_windows) - bucket.width)
        item_ids = np.repeat(
            np.array(bucket.members, np.int32), n_windows * REPETITIONS
        )

        rng, missed = np.random.default_rng(bucket.width), []
        for idx in rng.choice(bucket.members, _RECALL_TRIALS).tolist():
            passage = self.items[idx][: 2 * _MAX_WINDOW_WIDTH]
            missed.append(
                (
                    idx,
                    apply_random_edits(
                        passage, int(max_edit_share * len(passage) + 1e-9), rng
                    ),
                )
            )
        while not bucket.tables or len(missed) > (1 - target_recall) * _RECALL_TRIALS:
            if len(bucket.tables) == _MAX_HASH_TABLES:
                raise ValueError(
                    f"a recall of {target_recall} is out of reach; lower it or the share of edits"
                )
            keys = window_keys(
                symbols, starts, starts + bucket.width, bucket.width, len(bucket.tables)
            ).ravel()
            order = np.argsort(keys)
            bucket.tables.append((keys[order], item_ids[order]))

            copies = np.concatenate([copy for _, copy in missed])
            bounds = lengths_to_offsets([len(c) for _, c in missed])
            flags = self.pair_flags.take(self._pair_slots(copies))
            candidates = self._candidates(
                bucket, copies, bounds, flags, first_table=len(bucket.tables) - 1
            )
            missed = [
                (idx, copy)
                for text_idx, (idx, copy) in enumerate(missed)
                if (text_idx, idx) not in candidates
            ]

    def _candidates(
        self,
        bucket: _LengthBucket,
        symbols: np.ndarray,
        offsets: np.ndarray,
        flags: np.ndarray,
        first_table: int = 0,
    ) -> dict[tuple[int, int], set[int]]:
        """Map (text index, item index) to the starts of the text windows that share a key with that item in ``bucket``.

        An edit changes at most two bigrams, so a window is skipped if too few of its bigrams occur in the bucket. This
        prefilter has no false negatives and avoids embedding nearly all non-matching text.
        """
        min_hits = bucket.width - 1 - 2 * bucket.window_edits
        n_bigrams = bucket.width - 1
        cumulative_hits = np.zeros(len(symbols) + n_bigrams, np.int32)
        cumulative_hits[1 : len(symbols)] = flags & bucket.flag != 0
        np.cumsum(cumulative_hits, out=cumulative_hits)
        starts = np.flatnonzero(
            cumulative_hits[n_bigrams:] - cumulative_hits[: len(symbols)] >= min_hits
        )
        text_ids = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(starts + bucket.width, offsets[text_ids + 1])
        has_enough_hits = (
            cumulative_hits[ends - 1] - cumulative_hits[starts] >= min_hits
        )
        starts = starts[has_enough_hits]
        ends = ends[has_enough_hits]
        text_ids = text_ids[has_enough_hits]

        candidates = defaultdict(set)
        for batch in batch_by_weight(
            np.full(len(starts), REPETITIONS), _CANDIDATE_BATCH_SIZE
        ):
            for table_idx, (table_keys, item_ids) in enumerate(
                bucket.tables[first_table:], first_table
            ):
                keys = window_keys(
                    symbols, starts[batch], ends[batch], bucket.width, table_idx
                ).ravel()
                left = np.searchsorted(table_keys, keys)
                hits = np.flatnonzero(table_keys.take(left, mode="clip") == keys)
                counts = np.searchsorted(table_keys, keys[hits], "right") - left[hits]
                for chunk in batch_by_weight(counts, _CANDIDATE_BATCH_SIZE):
                    windows = np.repeat(
                        batch.start + hits[chunk] // REPETITIONS, counts[chunk]
                    )
                    for pair in distinct(
                        windows << 32
                        | item_ids[concat_ranges(left[hits[chunk]], counts[chunk])]
                    ).tolist():
                        candidates[int(text_ids[pair >> 32]), pair & 0xFFFFFFFF].add(
                            int(starts[pair >> 32])
                        )
        return candidates

    def matches(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (text index, item index, edit distance, start, end) for the best match of each item in each text.

        Ties go to the first occurrence. Texts are the slices of ``symbols`` between consecutive ``offsets``.
        """
        flags = self.pair_flags.take(self._pair_slots(symbols))
        for bucket in self.classes:
            for (text_idx, item_idx), window_starts in self._candidates(
                bucket, symbols, offsets, flags
            ).items():
                item = self.items[item_idx].tolist()
                starts = np.array(sorted(window_starts))
                alignments = []
                span = len(item) + self.edits[item_idx]
                for group in np.split(
                    starts, np.flatnonzero(np.diff(starts) > 2 * span) + 1
                ):
                    lo = max(group[0] - span, offsets[text_idx])
                    hi = min(group[-1] + 2 * span, offsets[text_idx + 1])
                    distance, end = find_best_substring_match(
                        item, symbols[lo:hi].tolist()
                    )
                    alignments.append((distance, int(lo + end)))
                distance, end = min(alignments)
                if distance <= self.edits[item_idx]:
                    region = symbols[max(end - span, offsets[text_idx]) : end].tolist()
                    yield text_idx, item_idx, distance, end - find_best_substring_match(
                        item[::-1], region[::-1]
                    )[1], end

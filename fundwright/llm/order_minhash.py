"""Order MinHash signatures (Marçais et al., Bioinformatics 2019), a locality-sensitive hash for edit distance.

A text is represented as the set of its k-mers, each tagged with its occurrence number so that repeats
count. Each signature slot selects the smallest few under its own random permutation, sorts them by
text position and hashes the tuple. Two texts match in a slot only if they select the same k-mers in
the same *order*, so reordering passages lowers the similarity, which plain MinHash would not detect.

All slots share one hash function, which assigns each k-mer occurrence to a slot. A slot ranks its own
k-mers first and all others by a slot-specific hash. Only short texts need this fallback.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    lit,
    sequence,
    substring,
)

from fundwright.llm.batches import decode_utf8

_SLOT_BYTES = 4
_KMER_BATCH_SIZE = 1 << 21
_LOW = np.uint64(0xFFFFFFFF)
_HIGH = np.uint64(0xFFFFFFFF << 32)
_CODE_POINT_LIMIT = 0x110000
# The increment and the multipliers of the SplitMix64 generator.
_STEP, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


@dataclass(frozen=True)
class OrderMinHash:
    """Computes signatures of `slots` hashed tuples, each with `picks` k-mers of `kmer_length` code points.

    The full text is hashed, and identical texts have identical signatures. A null text is treated as
    empty. A text shorter than one k-mer is padded, and a text with fewer than `picks` k-mers uses all
    of them. Long texts are hashed in batches, using about twelve bytes of memory per distinct k-mer.
    Rows are processed independently, so duplicates are preserved and empty input produces empty output.
    """

    kmer_length: int = 8
    picks: int = 2
    slots: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.kmer_length, self.picks, self.slots) < 1 or self.seed < 0:
            raise ValueError(
                f"Sizes must be positive and the seed not negative, got {self}"
            )

    def signature(self, text: Column | str) -> Column:
        """Return the BINARY signature of each text, four bytes per slot. Computed per row, with no shuffle."""

        @arrow_udf("binary")
        def order_minhash(texts: pa.Array) -> pa.Array:
            return pa.array(map(self.sign, decode_utf8(texts)), pa.binary())

        return order_minhash(coalesce(text, lit("")).cast("binary"))

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Return the similarity of two signatures as the fraction of matching slots, or null if either is null."""

        def count_matches(acc: Column, slot: Column) -> Column:
            left_hash, right_hash = (
                substring(signature, slot * _SLOT_BYTES + 1, _SLOT_BYTES)
                for signature in (left, right)
            )
            return acc + (left_hash == right_hash).cast("int")

        return (
            aggregate(sequence(lit(0), lit(self.slots - 1)), lit(0), count_matches)
            / self.slots
        )

    def sign(self, text: str) -> bytes:
        """Compute the signature of a single text."""
        num_kmers = max(len(text) - self.kmer_length + 1, 1)
        prior_counts = KmerCounter()
        kmers = occurrence_hashes = np.empty(0, np.uint64)
        for start in range(0, num_kmers, _KMER_BATCH_SIZE):
            batch = self.kmers(
                text[start : start + _KMER_BATCH_SIZE + self.kmer_length - 1]
            )
            occurrence_hashes = np.concatenate(
                [
                    occurrence_hashes,
                    hash_kmer_occurrences(batch, prior_counts) + np.uint64(len(kmers)),
                ]
            )
            kmers = np.concatenate([kmers, batch])
            if start + _KMER_BATCH_SIZE < num_kmers:
                # Prune k-mers that no slot has selected, since they can never be selected later.
                prior_counts.add(batch)
                selected_positions = np.unique(self.pick(occurrence_hashes))
                hashes = occurrence_hashes[
                    np.isin(occurrence_hashes & _LOW, selected_positions)
                ]
                hashes = hashes[np.argsort(hashes & _LOW)] & _HIGH
                kmers = kmers[selected_positions]
                occurrence_hashes = hashes | np.arange(
                    len(selected_positions), dtype=np.uint64
                )
        slot_hashes = np.arange(self.slots, dtype=np.uint64)
        for selected_kmers in kmers[np.sort(self.pick(occurrence_hashes), axis=1)].T:
            slot_hashes = permute_uint64(slot_hashes * _STEP + selected_kmers)
        return (slot_hashes >> 32).astype(">u4").tobytes()

    def kmers(self, text: str) -> np.ndarray:
        """Hash the k-mer at each position, storing the hash in the high 32 bits of a uint64."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
        if len(code_points) < self.kmer_length:
            code_points = np.pad(
                code_points,
                (0, self.kmer_length - len(code_points)),
                constant_values=_CODE_POINT_LIMIT,
            )
        hashes = np.full(
            len(code_points) - self.kmer_length + 1, self.seed + 1, np.uint64
        )
        for offset in range(self.kmer_length):
            hashes += code_points[offset : offset + len(hashes)]
            hashes *= _STEP
        return hashes & _HIGH

    def pick(self, occurrence_hashes: np.ndarray) -> np.ndarray:
        """Return the positions of each slot's top-ranked k-mers, given the output of `hash_kmer_occurrences`."""
        occurrence_hashes = np.sort(occurrence_hashes)
        num_picks = min(self.picks, len(occurrence_hashes))
        assigned_slots = (occurrence_hashes >> 32) * np.uint64(self.slots) >> 32
        slot_bounds = assigned_slots.searchsorted(
            np.arange(self.slots + 1, dtype=np.uint64)
        )
        selected_indices = slot_bounds[:-1, None] + np.arange(num_picks)
        (underfilled_slots,) = (selected_indices[:, -1] >= slot_bounds[1:]).nonzero()
        if len(underfilled_slots):
            slot_ids = underfilled_slots.astype(np.uint64)[:, None]
            ranks = np.where(
                assigned_slots == slot_ids,
                0,
                permute_uint64((occurrence_hashes & _HIGH) + slot_ids),
            )
            selected_indices[underfilled_slots] = np.argpartition(
                ranks, num_picks - 1, axis=1
            )[:, :num_picks]
        return (occurrence_hashes[selected_indices] & _LOW).astype(np.intp)


class KmerCounter:
    """Tracks the occurrence count of each k-mer across the previous batches of a text."""

    def __init__(self) -> None:
        self.hashes = self._counts = np.empty(0, np.uint32)

    def of(self, kmers: np.ndarray) -> np.ndarray:
        """Look up the count of each of the sorted `kmers`."""
        query_hashes = (kmers >> 32).astype(np.uint32)
        indices = self.hashes.searchsorted(query_hashes).clip(max=len(self.hashes) - 1)
        return self._counts[indices] * (self.hashes[indices] == query_hashes)

    def add(self, kmers: np.ndarray) -> None:
        unique_hashes, counts = np.unique(
            (kmers >> 32).astype(np.uint32), return_counts=True
        )
        indices = self.hashes.searchsorted(unique_hashes)
        is_new = indices == self.hashes.searchsorted(unique_hashes, "right")
        self._counts[indices[~is_new]] += counts[~is_new].astype(np.uint32)
        self._counts = np.insert(self._counts, indices[is_new], counts[is_new])
        self.hashes = np.insert(self.hashes, indices[is_new], unique_hashes[is_new])


def hash_kmer_occurrences(
    kmers: np.ndarray, prior_counts: KmerCounter | None = None
) -> np.ndarray:
    """Return a uint64 per k-mer: a hash of (k-mer, occurrence number) in the high 32 bits, its position in the low 32."""
    positions = np.arange(len(kmers), dtype=np.uint64)
    sorted_entries = np.sort(kmers | positions)
    kmers = sorted_entries & _HIGH
    run_starts = positions.copy()
    run_starts[1:] *= kmers[1:] != kmers[:-1]
    occurrences = positions - np.maximum.accumulate(run_starts)
    if prior_counts and len(prior_counts.hashes):
        occurrences += prior_counts.of(kmers)
    return permute_uint64(kmers | occurrences) & _HIGH | sorted_entries & _LOW


def permute_uint64(values: np.ndarray) -> np.ndarray:
    """Apply a fixed pseudorandom permutation (the SplitMix64 finalizer) to uint64 values."""
    values = (values ^ values >> 30) * _FIRST_MIX
    values = (values ^ values >> 27) * _SECOND_MIX
    return values ^ values >> 31

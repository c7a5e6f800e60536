"""Hamming-distance similarity join on 64-bit fingerprints, using anchor points.

Based on Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce". The anchors
are the codewords of a covering code. Each word is a *resident* of the anchor within its covering radius, and
is replicated as a *visitor* to every anchor within the covering radius plus the distance threshold. By the
triangle inequality, comparing residents with visitors at each anchor finds every pair within the threshold.

We use the Hamming code, a perfect code with covering radius 1. Over all 64 bits, threshold 3 would need
about 10,000 replicas per fingerprint. However, two fingerprints within 3 bits of each other differ by at most
1 bit in one of their halves. By default, each half therefore uses its own [31, 26] code with threshold 1,
which misses no pairs and needs 31 visitor replicas across 2 x 2^26 anchors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from duebook.functions.sql import columns, literal
from duebook.llm.documents import sized_lookup
from duebook.llm.workers import prepare_workers, concat_ranges, slice_by_weight
from duebook.operators.joins import lookup_join

COVERING_RADIUS = 1

_BUCKET_ROWS = 250_000
_PAIR_BATCH_SIZE = 1 << 19
# Approximate number of rows sampled per tile to detect skewed anchors.
_SAMPLES_PER_TILE = 128


@dataclass(frozen=True)
class HammingCover:
    """Covering code for matching fingerprints within a Hamming distance of ``max_distance``.

    Fingerprints are split into ``parts`` equal parts. Each part's code covers all but its highest bit.
    """

    max_distance: int = 3
    parts: int = 2

    def __post_init__(self) -> None:
        if self.parts not in (1, 2, 4, 8) or self.max_distance < 0:
            raise ValueError(
                "a fingerprint is cut into 1, 2, 4 or 8 parts, and the distance cannot be negative"
            )

    @property
    def code_bits(self) -> int:
        return 64 // self.parts - 1

    def offsets(self) -> list[list[int]]:
        """Return the XOR masks that map a word to its anchors, indexed by syndrome and ordered nearest first.

        The syndrome is the XOR of the 1-based positions of the set bits. It is 0 exactly for codewords.
        """
        masks_by_syndrome: list[list[int]] = [[] for _ in range(self.code_bits + 1)]
        for distance in range(COVERING_RADIUS + self.max_distance // self.parts + 1):
            for positions in combinations(range(1, self.code_bits + 1), distance):
                masks_by_syndrome[reduce(xor, positions, 0)].append(
                    sum(1 << position - 1 for position in positions)
                )
        return masks_by_syndrome

    def replicate(self, fingerprints: DataFrame) -> DataFrame:
        """Replicate each ``fingerprint`` to every ``anchor`` in range, plus one ``resident`` row per part."""
        bits = self.code_bits
        masks = [
            sum(1 << bit for bit in range(bits) if (bit + 1) >> check & 1)
            for check in range(bits.bit_length())
        ]
        syndrome = " + ".join(
            f"{1 << check} * (bit_count(word & {mask}L) % 2)"
            for check, mask in enumerate(masks)
        )
        word = (
            f"shiftrightunsigned(fingerprint, part * {bits + 1}) & {(1 << bits) - 1}L"
        )
        offsets = literal(
            [[anchor_offsets[0], *anchor_offsets] for anchor_offsets in self.offsets()]
        )
        return (
            fingerprints.selectExpr(
                "fingerprint", f"explode(sequence(0, {self.parts - 1})) AS part"
            )
            .selectExpr(
                "fingerprint", f"({word}) | shiftleft(bigint(part), {bits}) AS word"
            )
            .selectExpr("*", f"posexplode({offsets}[{syndrome}]) AS (rank, offset)")
            .selectExpr(
                "fingerprint", "word ^ offset AS anchor", "rank = 0 AS resident"
            )
        )


def build_similarity_edges(
    fingerprints: DataFrame, cover: HammingCover, tile_rows: int = 8192
) -> DataFrame:
    """Return edges (``a``, ``b``) that span the connected components of similar, distinct ``fingerprint`` values.

    Residents are compared with visitors at each anchor. To handle skew, an anchor with more than about
    ``tile_rows`` of either is split into a grid of tiles that still covers every resident-visitor pair. Tasks
    return a spanning forest of their matches, so the edge count is linear in cluster size rather than quadratic.
    """
    prepare_workers()
    skewed_anchors = sized_lookup(_find_skewed_anchors(fingerprints, cover, tile_rows))
    grid_row = "pmod(hash(fingerprint), height)"
    grid_column = "pmod(hash(fingerprint), width)"
    tiles = (
        "CASE WHEN height IS NULL THEN array(0L) "
        f"WHEN resident THEN sequence({grid_row} * width, {grid_row} * width + width - 1) "
        f"ELSE sequence({grid_column}, height * width - 1, width) END"
    )
    max_replicas = fingerprints.count() * cover.parts * max(map(len, cover.offsets()))
    bucketed = (
        lookup_join(cover.replicate(fingerprints), skewed_anchors, ["anchor"], "left")
        .selectExpr("fingerprint", "resident", "anchor", f"explode({tiles}) AS tile")
        .selectExpr("fingerprint", "resident", "hash(anchor, tile) AS cell")
        .selectExpr(
            "*",
            f"pmod(cell, {max(1, math.ceil(max_replicas / _BUCKET_ROWS))}) AS bucket",
        )
    )

    def find_bucket_edges(bucket: pa.Table) -> pa.Table:
        return _find_spanning_edges(bucket, cover.max_distance)

    return bucketed.groupBy("bucket").applyInArrow(find_bucket_edges, "a long, b long")


def _find_skewed_anchors(
    fingerprints: DataFrame, cover: HammingCover, tile_rows: int
) -> DataFrame:
    """Return the grid ``height`` and ``width`` for each anchor that needs more than one tile.

    Sizes are estimated from a sample. They only affect load balancing, not which pairs are compared.
    """
    sample_factor = max(1, tile_rows // _SAMPLES_PER_TILE)
    sampled = cover.replicate(
        fingerprints.filter(f"pmod(xxhash64(fingerprint), {sample_factor}) = 0")
    )
    dimensions = {
        dimension: f"greatest(1, ceil(count_if({condition}) * {sample_factor} / {tile_rows}))"
        for dimension, condition in (("height", "resident"), ("width", "NOT resident"))
    }
    return (
        sampled.groupBy("anchor")
        .agg(*columns(**dimensions))
        .filter("height * width > 1")
    )


def _find_spanning_edges(bucket: pa.Table, max_distance: int) -> pa.Table:
    """Compare residents with visitors per cell, and link each match to its component's smallest fingerprint."""
    cells = bucket["cell"].to_numpy()
    is_resident = bucket["resident"].to_numpy()
    values, nodes = np.unique(bucket["fingerprint"].to_numpy(), return_inverse=True)
    residents, visitors = np.flatnonzero(is_resident), np.flatnonzero(~is_resident)
    visitors = visitors[np.argsort(cells[visitors])]
    starts, ends = (
        np.searchsorted(cells[visitors], cells[residents], side)
        for side in ("left", "right")
    )
    counts = ends - starts
    resident_nodes = nodes[residents]
    visitor_nodes = nodes[visitors]

    roots = np.arange(len(values))
    for batch in slice_by_weight(counts, _PAIR_BATCH_SIZE):
        a = np.repeat(resident_nodes[batch], counts[batch])
        b = visitor_nodes[concat_ranges(starts[batch], counts[batch])]
        is_match = (
            np.bitwise_count((values[a] ^ values[b]).view(np.uint64)) <= max_distance
        )
        _union_sets(roots, a[is_match], b[is_match])
    non_roots = np.flatnonzero(roots != np.arange(len(values)))
    return pa.table({"a": values[non_roots], "b": values[roots[non_roots]]})


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each pair in place. Invariant: ``roots`` maps every node to its set's smallest member."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents

"""Near-duplicate detection by SimHash, with meet-in-the-middle Hamming ball hashing.

Two fingerprints within Hamming distance ``r`` share a variant within ``r / 2`` bits of both. Each distinct fingerprint
therefore emits all variants within half the radius, equal variants are grouped, and the resulting candidate pairs are
deduplicated and verified. There are no false negatives.

At radius 4 a fingerprint has 2,081 variants, which take far more bytes than its document. They are therefore shuffled
in compact form: the shuffle key is a variant's low bits (its *cell*), and one row represents all variants of a
fingerprint in that cell. The task that processes a cell enumerates the high bits. Oversized cells are split on
additional bits, so group size stays bounded however skewed the fingerprints are.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrays import run_start_mask, find_runs
from salesmart.llm.corpus import select_id_and_text, unique_column_name
from salesmart.operators.components import connected_components
from salesmart.operators.joins import join_lookup
from salesmart.storage.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Maximum number of variants that one task sorts at a time.
MAX_VARIANTS_PER_CELL = 3_000_000

_BITS = 64
_FIRST_CELL_BITS = 8
_SPLIT_BITS = 4


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)),
        np.uint64,
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a non-null text column, as a long.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64 of more than half of
    the shingles. A text shorter than a shingle is treated as one shingle, and a text without words hashes to zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            _fingerprint(value.as_py(), shingle_words) for value in texts
        )
        return pa.array(np.frombuffer(fingerprints, np.int64))

    return simhash(text.cast("binary"))


def _bit_flip_masks(low: int, high: int, max_flips: int) -> list[int]:
    """Return every mask with at most ``max_flips`` bits set in ``[low, high)``, as signed 64-bit integers."""
    masks = (
        sum(1 << bit for bit in bits)
        for k in range(max_flips + 1)
        for bits in combinations(range(low, high), k)
    )
    return [mask - (mask >> 63 << 64) for mask in masks]


def _hamming_ball_size(bits: int, radius: int) -> int:
    return sum(math.comb(bits, distance) for distance in range(radius + 1))


def _extend_cells(cells: DataFrame, low: int, high: int, radius: int) -> DataFrame:
    """Explode each row into its variants over bits ``[low, high)``, tracking the remaining flip budget in ``left``."""
    mask_lists = (
        ", ".join(f"{mask}L" for mask in _bit_flip_masks(low, high, budget))
        for budget in range(radius + 1)
    )
    flips_sql = f"array({', '.join(f'array({masks})' for masks in mask_lists)})[left]"
    range_mask_sql = (
        f"shiftleft(shiftrightunsigned(-1L, {_BITS - (high - low)}), {low})"
    )
    return cells.selectExpr("*", f"explode({flips_sql}) AS flip").selectExpr(
        f"{high} AS bits",
        f"cell | ((fingerprint ^ flip) & {range_mask_sql}) AS cell",
        "left - bit_count(flip) AS left",
        "fingerprint",
        "node",
    )


def _partition_into_cells(
    nodes: DataFrame, radius: int, cell_variants: int
) -> DataFrame:
    """Partition the variants within ``radius`` bits of each fingerprint into cells.

    Each cell holds at most ``cell_variants`` variants, unless they all have the same value.
    """
    num_variants = nodes.count() * _hamming_ball_size(_BITS, radius)
    bits = next(
        (
            bits
            for bits in range(_FIRST_CELL_BITS, 32, _SPLIT_BITS)
            if num_variants >> bits < cell_variants
        ),
        32,
    )
    cells = _extend_cells(
        nodes.selectExpr("*", "0L AS cell", f"{radius} AS left"), 0, bits, radius
    )
    finalized = []
    while bits < _BITS:
        variants_per_row = F.lit(
            [_hamming_ball_size(_BITS - bits, r) for r in range(radius + 1)]
        )[F.col("left")]
        cell_sizes = cells.groupBy("cell").agg(F.sum(variants_per_row).alias("load"))
        oversized_cells = materialize(
            cell_sizes.filter(F.col("load") > cell_variants).select("cell")
        )
        if oversized_cells.isEmpty():
            break
        finalized.append(
            join_lookup(
                cells, oversized_cells, "cell", "left_anti", spread_by="node"
            ).select(cells.columns)
        )
        rows_to_split = materialize(
            join_lookup(cells, oversized_cells, "cell", "left_semi", spread_by="node")
        )
        cells = _extend_cells(rows_to_split, bits, bits + _SPLIT_BITS, radius)
        bits += _SPLIT_BITS
    return reduce(DataFrame.union, finalized, cells)


def _find_collisions(
    fingerprints: np.ndarray, budgets: np.ndarray, bits: int, cell: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted variants shared by multiple fingerprints in a cell, and the source row index of each."""
    bases = (fingerprints >> np.uint64(bits) << np.uint64(bits)) | np.int64(cell).view(
        np.uint64
    )
    variants, source_rows = [], []
    for budget in np.unique(budgets):
        rows = np.flatnonzero(budgets == budget).astype(np.int32)
        masks = np.array(_bit_flip_masks(bits, _BITS, budget), np.int64).view(np.uint64)
        variants.append((bases[rows, None] ^ masks).ravel())
        source_rows.append(np.repeat(rows, len(masks)))
    variants = np.concatenate(variants)
    source_rows = np.concatenate(source_rows)
    order = np.argsort(variants)
    variants = variants[order]
    is_run_start = run_start_mask(variants)
    is_collision = ~(is_run_start & np.append(is_run_start[1:], True))
    return variants[is_collision], source_rows[order[is_collision]]


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's connected component, given edges between ``src`` and ``dst``."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _link_cell(cell: pa.Table, max_distance: int) -> pa.Table:
    """Build the near-duplicate edges within a cell: at most one per fingerprint, pointing to its component root."""
    cell = cell.sort_by("node")
    nodes = cell["node"].to_numpy()
    fingerprints = cell["fingerprint"].to_numpy().view(np.uint64)
    variants, rows = _find_collisions(
        fingerprints,
        cell["left"].to_numpy(),
        cell["bits"][0].as_py(),
        cell["cell"][0].as_py(),
    )
    # If any two fingerprints that share a variant match, the one closest to that variant matches all of them. Pairing
    # each with that hub therefore gives the same components as an all-pairs comparison.
    run_starts, run_lengths = find_runs(variants)
    distance_keys = (
        np.bitwise_count(variants ^ fingerprints[rows]).astype(np.int64) * len(nodes)
        + rows
    )
    hubs = np.repeat(
        np.minimum.reduceat(distance_keys, run_starts) % len(nodes), run_lengths
    )
    hubs, rows = np.divmod(np.unique(hubs * len(nodes) + rows), len(nodes))
    is_match = np.bitwise_count(fingerprints[hubs] ^ fingerprints[rows]) <= max_distance
    roots = nodes[_find_component_roots(len(nodes), hubs[is_match], rows[is_match])]
    return pa.table({"node": nodes[roots != nodes], "other": roots[roots != nodes]})


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_variants: int = MAX_VARIANTS_PER_CELL,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints match if their Hamming distance is at most ``max_distance``, and each component is identified by its
    smallest ``doc_id``. Null and empty texts have fingerprint zero, which is matched like any other value.
    Rows with a null id are excluded from matching and get a null component.
    """
    fingerprints = materialize(
        select_id_and_text(docs).select(
            "doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")
        )
    )
    rows_with_id = fingerprints.filter("doc_id IS NOT NULL")
    nodes = materialize(
        rows_with_id.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    cells = _partition_into_cells(
        nodes, math.ceil(max_distance / 2), cell_variants
    ).groupBy("bits", "cell")
    edges = cells.applyInArrow(
        lambda cell: _link_cell(cell, max_distance), "node long, other long"
    )
    labelled_nodes = nodes.join(connected_components(edges), "node", "left")
    components = materialize(
        labelled_nodes.select(
            "fingerprint", F.coalesce("component", "node").alias("component_id")
        )
    )
    clustered = join_lookup(
        fingerprints, components, "fingerprint", "left", spread_by="doc_id"
    )
    return clustered.selectExpr(
        "doc_id",
        "fingerprint",
        "if(doc_id IS NULL, NULL, component_id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate component, preserving all columns.

    Rows that share an id are treated as one document and deduplicated. Rows with a null id are always kept.
    """
    canonical_id_col = unique_column_name(docs, "first_id")
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_ids = groups.filter("doc_id = component_id").select(
        F.col("doc_id").alias(canonical_id_col)
    )
    deduped = docs.join(
        canonical_ids, F.col("doc_id") == F.col(canonical_id_col), "left_semi"
    ).dropDuplicates(["doc_id"])
    return deduped.union(docs.filter("doc_id IS NULL"))

"""Test tokenization, bin packing and the round trip between documents and packed sequences."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from salesmart.llm import jobs
from salesmart.llm.bins import best_fit_decreasing, improve_packing
from salesmart.llm.packing import (
    pack_pieces,
    tokenize_into_pieces,
    build_training_sequences,
)
from salesmart.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    sample_rows,
)

FRAGMENTS = [
    *"aZé.,'s1 \n\t\r\x1c\x85\xa0\u2003\u3000語😀",
    "<|endoftext|>",
    "'ll",
    " the",
    "  ",
    "\n\n",
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("byte_bpe_50k.json")


def reference_pieces(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, end in enumerate(
            range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity)
        ):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def validate_and_group_sequences(pieces, capacity):
    """Group pieces by sequence ID, asserting that each sequence is contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, total = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets and total <= capacity
    return sequences


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_matches_tokenizer(name):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text()
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, max_examples=600)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
        )
    )
    def assert_encodings_match(texts):
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected

    assert_encodings_match()


@given(st.lists(st.integers(1, 50)))
def test_improve_packing_preserves_items_and_is_no_worse_than_best_fit(sizes):
    initial_bins = best_fit_decreasing(sizes, 50)
    bins = improve_packing(initial_bins, 50)
    assert Counter(chain(*bins)) == Counter(sizes) and all(
        0 < sum(items) <= 50 for items in bins
    )
    assert len(bins) <= len(initial_bins)
    assert sum(sum(items) ** 2 for items in bins) >= sum(
        sum(items) ** 2 for items in initial_bins
    )


def test_improve_packing_uses_fewer_bins_than_best_fit():
    assert len(best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)) == 3
    assert len(improve_packing(best_fit_decreasing([4, 4, 3, 3, 3, 3], 10), 10)) == 2
    sizes = random.Random(1).choices(range(300, 900), k=3000)
    lower_bound = sum(sizes) / 2048
    initial_bins = best_fit_decreasing(sizes, 2048)
    assert (
        len(initial_bins) > 1.03 * lower_bound
        and len(improve_packing(initial_bins, 2048)) < 1.015 * lower_bound
    )


def test_packed_sequences_preserve_document_tokens(spark, path):
    rows = [(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(80)] + [
        (99, "a" + " a" * 62),
        *make_edge_case_rows(),
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, rows), path, capacity=64),
        capacity=64,
        shard_pieces=500,
    )
    pieces = packed_df.collect()
    assert sort_rows((*piece[:4], bytes(piece.ids)) for piece in pieces) == sort_rows(
        reference_pieces(rows, path, 64)
    )
    expected = {
        sequence_id: b"".join(piece.ids for piece in sequence)
        for sequence_id, sequence in validate_and_group_sequences(pieces, 64).items()
    }
    assert {
        row.sequence_id: bytes(row.ids)
        for row in build_training_sequences(packed_df).collect()
    } == expected


def test_duplicate_rows_do_not_skew_shards(spark):
    pieces_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 7, id) AS doc_id", "0 AS piece", "2048L AS length"
    )
    shards_df = pack_pieces(pieces_df, shard_pieces=3000).selectExpr(
        "shiftright(sequence_id, 32) AS shard"
    )
    assert (
        max(count for _, count in shards_df.groupBy("shard").count().collect()) < 3500
    )


def test_empty_table_and_oversized_pieces(spark, path):
    assert pack_pieces(tokenize_into_pieces(documents(spark, []), path)).count() == 0
    with pytest.raises(ValueError, match="length from 1 to 8"):
        pack_pieces(
            tokenize_into_pieces(documents(spark, [(1, generate_text(1, 50))]), path),
            capacity=8,
        )


def test_job_packing_is_near_optimal(spark, small_sample, path):
    pieces = jobs.pack_documents(spark, small_sample).collect()
    rows = sample_rows(spark, small_sample)
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_pieces(rows, path, 2048)
    ]
    assert sort_rows(piece[:5] for piece in pieces) == sort_rows(expected)
    assert (
        len(validate_and_group_sequences(pieces, 2048))
        <= sum(piece.length for piece in pieces) // 2048 + 2
    )

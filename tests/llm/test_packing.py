import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stockferry.llm import queries
from stockferry.llm.bpe import Encoder, read_tokenizer
from stockferry.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    pack_by_sum_of_squares,
)
from tests.llm.corpus import documents, make_edge_case_rows

TEXT_FRAGMENTS = [
    *" \n\t\xa0\x85 　\x1f\x00'.1aéя漢🎁",
    "  ",
    "|",
    ",",
    "'s",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return queries.resolve_tokenizer_path(queries.BPE_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(path):
    return Encoder(read_tokenizer(path), cache_bytes=2000)


def assert_contiguous_packing(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths) / math.ceil(sum(sequence_lengths.values()) / capacity)


def expected_pieces(docs, tokenizer, capacity):
    for doc_id, text, *_ in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = range(len(ids), 0, -capacity)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()


@settings(max_examples=600)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), max_size=4
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(queries.resolve_tokenizer_path("word_bpe_49k.json"))


@given(st.lists(st.integers(1, 10), min_size=1, max_size=40))
def test_each_bin_assignment_minimizes_sum_of_squares(lengths):
    def sum_of_squares(bin_loads):
        return sum(
            count**2 for load, count in Counter(bin_loads.values()).items() if load < 10
        )

    bin_loads = {}
    for piece_index, (length, assigned_bin, offset) in enumerate(
        zip(lengths, *pack_by_sum_of_squares(np.array(lengths), 10))
    ):
        candidate_bins = [
            bin_id for bin_id, load in bin_loads.items() if load + length <= 10
        ] or [piece_index]
        costs = {
            bin_id: sum_of_squares(
                {**bin_loads, bin_id: bin_loads.get(bin_id, 0) + length}
            )
            for bin_id in candidate_bins
        }
        assert costs[assigned_bin] == min(costs.values()) and offset == bin_loads.get(
            assigned_bin, 0
        )
        bin_loads[assigned_bin] = offset + length


def test_packs_all_tokens_into_near_minimal_sequence_count(spark, data_root, tokenizer):
    data_dir = str(data_root / "sf0.01")
    pieces = queries.pack_documents(spark, data_dir).collect()
    expected = expected_pieces(
        queries.read_table(spark, data_dir, "documents").collect(), tokenizer, 2048
    )
    assert Counter(piece[:5] for piece in pieces) == Counter(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert assert_contiguous_packing(pieces, 2048) <= 1.005


@pytest.mark.usefixtures("as_if_large")
def test_edge_cases_round_trip_through_assembled_sequences(spark, path, tokenizer):
    docs = [
        *make_edge_case_rows(),
        *((n, " a" * n) for n in (510, 511, 512, 1023)),
        *[(7, "copy")] * 60,
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, docs), path, 512), 512, shard_pieces=20
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert_contiguous_packing(pieces, 512)
    recovered = (
        (
            *piece[:4],
            sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length],
        )
        for piece in pieces
    )
    assert Counter(recovered) == Counter(expected_pieces(docs, tokenizer, 512))


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_by_sum_of_squares(np.array([11]), 10)


def test_empty_input(spark):
    assert queries.build_packing_plan(documents(spark, [])).collect() == []

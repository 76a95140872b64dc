import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from stockferry.llm.documents import slice_text_batches
from stockferry.llm.key_filter import build_bloom_filter
from stockferry.llm.words import split_words

TEXTS_STRATEGY = st.lists(st.text("aAé🎁 \n\x0b\x1f", max_size=12), max_size=6)


@given(TEXTS_STRATEGY)
def test_split_words_matches_reference_regex(texts):
    words = split_words(pa.array(["sliced off", *texts])[1:], lower=True)
    actual_words = words.vocabulary.take(words.ids).to_pylist()
    expected = [
        (text_index, match[0].decode().replace("A", "a"), *match.span())
        for text_index, text in enumerate(texts)
        for match in re.finditer(rb"[^ \t-\r]+", text.encode())
    ]
    assert list(zip(words.owners, actual_words, words.starts, words.ends)) == expected


@given(TEXTS_STRATEGY)
def test_window_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(texts, pa.string()))
    tokenized_texts = [text.encode().split() for text in texts]
    windows = [
        tuple(tokens[i : i + 3])
        for tokens in tokenized_texts
        if tokens
        for i in range(max(1, len(tokens) - 2))
    ]
    hashes = words.window_hashes(3)[-1][words.window_starts(3)]
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_batch_slices_respect_size_limit_without_splitting_texts():
    batch = pa.record_batch({"text": ["aa", "bb", "", "c" * 9, "d"]})
    assert [
        batch_slice["text"].to_pylist()
        for batch_slice in slice_text_batches([batch], 4)
    ] == [["aa", "bb", ""], ["c" * 9], ["d"]]


def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark):
    keys_df = spark.range(2000).selectExpr("xxhash64(id) AS key")
    present_keys = keys_df.toArrow()["key"].to_numpy()
    absent_keys = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 50_000)
    default_filter = build_bloom_filter(keys_df, "key")
    saturated_filter = build_bloom_filter(keys_df, "key", max_bits=256)
    assert (
        len(default_filter(present_keys)) == len(saturated_filter(present_keys)) == 2000
    )
    assert len(default_filter(absent_keys)) < 50

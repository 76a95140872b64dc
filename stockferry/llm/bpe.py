"""Byte-level BPE tokenization with a per-task cache that avoids re-tokenizing repeated words."""

from __future__ import annotations

import json
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stockferry.llm.words import strings_from_offsets, concat_utf8

CACHE_BYTES = 32 << 20

_SPECIAL_TOKEN_PATTERN = re.compile(r"<[A-Za-z0-9|/_]+>")
# Words of Latin, Greek or Cyrillic letters, which the pre-tokenizer would not split further.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωЀ-џ]+")
# A byte-level vocabulary maps visible Latin-1 bytes to themselves and all other bytes to code points starting at 256.
_BYTE_TO_CODE_POINT = {
    byte: 256 + index
    for index, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}

_OTHER, _SPACE, _LINE_FEED, _VISIBLE, _PUNCTUATION, _LETTER, _TWO_BYTE_LEAD = range(7)


def read_tokenizer(path: str) -> str:
    """Read and validate a `tokenizers` JSON file. Tasks receive its contents, so executors do not need the file.

    Only tokenizers that encode each word independently of its context are accepted.
    """
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(config.get(step) for step in ("normalizer", "truncation", "padding"))
        or any(token["lstrip"] or token["rstrip"] for token in config["added_tokens"])
        or not all(
            _SPECIAL_TOKEN_PATTERN.fullmatch(token["content"])
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer_json


class Encoder:
    """Caching encoder that produces the same ids as tokenizing full texts with `add_special_tokens=False`.

    Special token strings in the input are encoded as special tokens unless `specials_as_text` is set.
    """

    def __init__(
        self,
        tokenizer_json: str,
        specials_as_text: bool = False,
        cache_bytes: int = CACHE_BYTES,
    ):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = specials_as_text
        self._cache_bytes = cache_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the offsets that delimit each text. Texts must be non-null."""
        data, offsets = concat_utf8(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = strings_from_offsets(data, boundaries).dictionary_encode()
        encoded = self._lookup(words.dictionary).take(words.indices)
        return (
            encoded.flatten().to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _lookup(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > self._cache_bytes:
            self._forget()
        cache_hits = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[cache_hits.drop_null()] = pc.indices_nonzero(
            cache_hits.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._words = pa.concat_arrays([self._words, words.take(cache_misses)])
        self._ids = pa.concat_arrays(
            [self._ids, self._tokenize(words.take(cache_misses))]
        )
        return self._ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        bpe_tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in words.to_numpy(zero_copy_only=False):
            if _PLAIN_WORD_PATTERN.fullmatch(word):
                ids += [
                    token.id
                    for token in bpe_tokenize(
                        word.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                    )
                ]
            else:
                ids += self._tokenizer.encode(word, add_special_tokens=False).ids
            offsets.append(len(ids))
        return pa.LargeListArray.from_arrays(offsets, np.array(ids, np.uint32))

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_list(pa.uint32())
        )


def _classify_byte(byte: int) -> int:
    if chr(byte) in string.ascii_letters:
        return _LETTER
    if chr(byte) in string.punctuation and chr(byte) not in "|/_>":
        return _PUNCTUATION
    if 0x20 < byte < 0x7F:
        return _VISIBLE
    # UTF-8 lead bytes for U+00C0 to U+07FF, a range that contains no whitespace.
    if 0xC3 <= byte <= 0xDF:
        return _TWO_BYTE_LEAD
    return {" ": _SPACE, "\n": _LINE_FEED}.get(chr(byte), _OTHER)


def _find_word_boundaries(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of split points that no regular or special token can span.

    Split points occur at the start of whitespace, after a single line feed, and between a letter and punctuation.
    """
    classes = np.frombuffer(
        bytes(2) + data.translate(bytes(map(_classify_byte, range(256)))) + bytes(1),
        np.uint8,
    )
    prev2_class = classes[:-2]
    prev_class = classes[1:-1]
    next_class = classes[2:]
    is_boundary = ((prev_class >= _VISIBLE) | (prev2_class == _TWO_BYTE_LEAD)) & (
        (next_class == _SPACE) | (next_class == _LINE_FEED)
    )
    is_boundary |= (
        (prev2_class >= _VISIBLE)
        & (prev_class == _LINE_FEED)
        & (next_class >= _VISIBLE)
    )
    is_boundary |= (prev_class == _LETTER) & (next_class == _PUNCTUATION)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)

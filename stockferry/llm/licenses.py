"""Detect license texts and notices in documents, even when reflowed, commented out or slightly reworded.

Each template is reduced to a few fingerprints by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003). Every word
n-gram of a document is looked up in an inverted index of these fingerprints. When enough hits share a similar offset
between document and template, a banded local alignment around that offset determines which words match.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from stockferry.llm.documents import map_texts, sanitize_text
from stockferry.llm.license_templates import LicenseTemplate, build_standard_templates
from stockferry.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    TokenizedTexts,
    code_point_offsets,
    split_words,
)

_MATCH_SCORE, _EDIT_PENALTY = 2, 1


@dataclass(frozen=True)
class ScanSettings:
    """Fingerprinting and alignment settings for license detection.

    Winnowing selects one fingerprint from every `window` consecutive n-grams of `gram` words; short templates use a
    smaller window. A template is aligned wherever at least `min_fingerprint_share` of its fingerprints cluster
    together. The alignment may deviate from their offsets by a quarter of the template length, capped at `band` words.
    A match is reported if it covers at least `min_coverage` of the template's words.
    """

    gram: int = 3
    window: int = 4
    min_fingerprint_share: float = 0.15
    band: int = 24
    min_coverage: float = 0.7


def scan_for_licenses(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return each row's `doc_id` and its `matches` (`license`, `coverage`, `start`, `end`) in text order.

    Matching ignores ASCII case and punctuation, and offsets are in code points. Overlapping matches are resolved by
    highest score, then highest coverage, then template order. Null and empty texts have no matches. The template
    index is sent to every task, so no shuffle is needed.
    """
    index = _TemplateIndex(
        build_standard_templates() if templates is None else templates, settings
    )
    result_ddl = "matches array<struct<license string, coverage double, start bigint, end bigint>>"
    return map_texts(
        docs_df.select("doc_id", sanitize_text()),
        lambda texts: [index.scan(texts)],
        result_ddl,
    )


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each sliding window, taking the rightmost on ties."""
    windows = sliding_window_view(hashes, window_size)
    return np.unique(
        np.arange(len(windows)) + window_size - 1 - windows[:, ::-1].argmin(axis=1)
    )


def align(
    template: Sequence[int], text: Sequence[int], min_offset: int, max_offset: int
) -> tuple[int, list[tuple[int, int]]]:
    """Compute the best local alignment using banded Smith-Waterman.

    `template[i]` can only be paired with `text[i + min_offset : i + max_offset + 1]`. Returns the score and the
    (template, text) positions of the matching words. Each cell stores a score and a linked list of such positions.
    """
    empty_cell = best_cell = (0, None)
    prev_row = [empty_cell] * (max_offset - min_offset + 2)
    for template_pos, word in enumerate(template):
        row = [empty_cell] * len(prev_row)
        for text_pos in range(
            max(0, template_pos + min_offset),
            min(len(text), template_pos + max_offset + 1),
        ):
            diagonal = text_pos - template_pos - min_offset
            score, path = max(
                prev_row[diagonal],
                prev_row[diagonal + 1],
                row[diagonal - 1],
                key=lambda cell: cell[0],
            )
            if (
                word == text[text_pos]
                and prev_row[diagonal][0] + _MATCH_SCORE >= score - _EDIT_PENALTY
            ):
                row[diagonal] = (
                    prev_row[diagonal][0] + _MATCH_SCORE,
                    ((template_pos, text_pos), prev_row[diagonal][1]),
                )
                best_cell = (
                    row[diagonal] if row[diagonal][0] > best_cell[0] else best_cell
                )
            elif score > _EDIT_PENALTY:
                row[diagonal] = (score - _EDIT_PENALTY, path)
        prev_row = row
    (score, path), pairs = best_cell, []
    while path:
        pair, path = path
        pairs.append(pair)
    return score, pairs[::-1]


class _IndexedTemplate(NamedTuple):
    license: str
    words: list[int]
    required: set[int]
    fingerprints: int
    band: int


class _Match(NamedTuple):
    score: int
    coverage: float
    license: str
    first: int
    last: int


class _TemplateIndex:
    def __init__(self, templates: Sequence[LicenseTemplate], settings: ScanSettings):
        self.settings = settings
        self.templates = []
        self.postings = defaultdict(list)
        for template_id, template in enumerate(templates):
            words = _words(pa.array([template.text, template.required]))
            hashes = words.window_hashes(settings.gram)
            num_words = words.bounds[1]
            if num_words < settings.gram:
                raise ValueError(
                    f"a template of {template.license} has fewer than {settings.gram} words"
                )
            ngram_hashes = hashes[-1][: num_words - settings.gram + 1]
            positions = winnow(
                ngram_hashes,
                max(1, min(settings.window, len(ngram_hashes) // settings.window)),
            ).tolist()
            for position in positions:
                self.postings[int(ngram_hashes[position])].append(
                    (template_id, position)
                )
            band = int(min(settings.band, 1 + num_words // 4))
            word_hashes = hashes[0].tolist()
            self.templates.append(
                _IndexedTemplate(
                    template.license,
                    word_hashes[:num_words],
                    set(word_hashes[num_words:]),
                    len(positions),
                    band,
                )
            )

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the license matches for each text."""
        words = _words(texts)
        hashes = words.window_hashes(self.settings.gram)
        hits = defaultdict(lambda: defaultdict(list))
        for word_index in pc.indices_nonzero(
            pc.is_in(hashes[-1], pa.array(list(self.postings), pa.int64()))
        ).to_pylist():
            row = words.owners[word_index]
            for template_id, template_pos in self.postings[int(hashes[-1][word_index])]:
                hits[row][template_id].append(
                    (int(word_index - words.bounds[row] - template_pos), template_pos)
                )
        results = [[] for _ in range(len(texts))]
        for row, hits_by_template in hits.items():
            word_slice = slice(*words.bounds[row : row + 2])
            char_offsets = code_point_offsets(texts[row].as_py().encode())
            word_hashes, starts, ends = (
                hashes[0][word_slice].tolist(),
                char_offsets[words.starts[word_slice]],
                char_offsets[words.ends[word_slice]],
            )
            matches = [
                match
                for entry in sorted(hits_by_template.items())
                for match in self._confirm(word_hashes, *entry)
            ]
            for match in _select_non_overlapping(matches, len(word_hashes)):
                results[row].append(
                    (
                        match.license,
                        match.coverage,
                        starts[match.first],
                        ends[match.last],
                    )
                )
        return results

    def _confirm(
        self, word_hashes: list[int], template_id: int, hits: list[tuple[int, int]]
    ) -> Iterator[_Match]:
        """Cluster the (offset, template position) `hits`, align the template at each cluster and yield the matches."""
        template = self.templates[template_id]
        clusters = []
        for hit in sorted(hits):
            if not clusters or hit[0] > clusters[-1][0][0] + template.band:
                clusters.append([])
            clusters[-1].append(hit)
        for cluster in clusters:
            offsets, positions = zip(*cluster)
            if (
                len(set(positions))
                < self.settings.min_fingerprint_share * template.fingerprints
            ):
                continue
            score, pairs = align(
                template.words,
                word_hashes,
                offsets[0] - template.band,
                offsets[-1] + template.band,
            )
            coverage = len(pairs) / len(template.words)
            if coverage >= self.settings.min_coverage and template.required <= {
                word_hashes[text_pos] for _, text_pos in pairs
            }:
                yield _Match(
                    score, coverage, template.license, pairs[0][1], pairs[-1][1]
                )


def _select_non_overlapping(matches: list[_Match], num_words: int) -> list[_Match]:
    """Greedily select the best non-overlapping matches in a text of `num_words` words and return them in text order."""
    covered, selected = np.zeros(num_words, bool), []
    for match in sorted(matches, key=lambda match: (-match.score, -match.coverage)):
        if not covered[match.first : match.last + 1].any():
            covered[match.first : match.last + 1] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.first)


def _words(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts, ASCII_NON_ALPHANUMERIC, lower=True)

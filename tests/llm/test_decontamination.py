import random
from collections import defaultdict

import pytest

from stockferry.llm import queries
from stockferry.llm.decontamination import check_contamination, drop_contaminated
from stockferry.llm.postings import PositionalIndex
from stockferry.llm.sql import EXACT_CONTAMINATION_SQL
from tests.llm.corpus import (
    ITEM_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    run_duckdb_query,
    add_conflicting_columns,
)
from tests.support import to_multiset, create_df

BENCHMARK_QUESTION = generate_text("question", 20)
QUESTION_NGRAM = " ".join(BENCHMARK_QUESTION.split()[3:16])


def occurrences(words, ngram, slop):
    """Yield (start, end, is_exact) for the shortest in-order n-gram match at each start, allowing `slop` extra words."""
    for start in (start for start, word in enumerate(words) if word == ngram[0]):
        positions = iter(range(start, min(len(words), start + len(ngram) + slop)))
        matched = [
            next((pos for pos in positions if words[pos] == term), None)
            for term in ngram
        ]
        if None not in matched:
            yield start, matched[-1] + 1, matched[-1] + 1 - start == len(ngram)


def test_report_matches_reference_sql(spark, small_dir):
    report = queries.find_contamination(spark, small_dir)
    assert to_multiset(report.drop("n_near_hit")) == run_duckdb_query(
        EXACT_CONTAMINATION_SQL, small_dir
    )
    assert not report.filter("contaminated").isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_report_matches_reference_sql_on_edge_cases(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        BENCHMARK_QUESTION.upper().replace(" ", ", _"),
        "a " * 5000,
        QUESTION_NGRAM[:-1],
        f"{QUESTION_NGRAM} {QUESTION_NGRAM} x",
    ]
    items = [
        (9, BENCHMARK_QUESTION),
        (9, BENCHMARK_QUESTION),
        (10, QUESTION_NGRAM),
        (2, "One!"),
        (5, "a " * 14),
    ]
    items += [(3, None), (4, "?"), (None, "écru")]
    tables = {
        "documents": documents(spark, enumerate(texts)),
        "benchmark": add_conflicting_columns(create_df(spark, ITEM_SCHEMA, items)),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    report = queries.find_contamination(spark, str(tmp_path))
    assert to_multiset(report.drop("n_near_hit")) == run_duckdb_query(
        EXACT_CONTAMINATION_SQL, **tables
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_search_matches_brute_force_with_small_segments_and_blocks(
    spark, tmp_path, slop
):
    rng = random.Random(slop)
    texts, items = (
        [
            rng.choices("abcdef", [9, 5, 3, 2, 1, 1], k=rng.randint(0, max_words))
            for _ in range(40)
        ]
        for max_words in (50, 8)
    )
    expected = defaultdict(set)
    actual = defaultdict(set)
    for item_id, item in enumerate(items):
        ngrams = [item[i : i + 4] for i in range(max(1, len(item) - 3)) if item]
        for doc_id, words in enumerate(texts):
            for start, end, exact in (
                hit for ngram in ngrams for hit in occurrences(words, ngram, slop)
            ):
                expected[doc_id, item_id, exact].update(range(start, end))

    index = PositionalIndex.build(
        documents(spark, enumerate(map(" ".join, texts))), f"{tmp_path}/index", 300
    )
    matches = index.search(
        create_df(spark, ITEM_SCHEMA, list(enumerate(map(" ".join, items)))),
        4,
        slop,
        block_bytes=600,
    )
    for match in matches.join(index.documents(), ["segment", "row"]).collect():
        actual[match.key.doc_id, match.item_id, match.exact].update(
            range(match.start, match.end)
        )
    assert actual == expected


def test_ngram_with_inserted_words_is_only_a_near_hit(spark):
    words = QUESTION_NGRAM.split()
    docs = documents(
        spark,
        (
            (n_inserted, " ".join([*words[:6], *["um"] * n_inserted, *words[6:]]))
            for n_inserted in (0, 2, 3)
        ),
    )
    result_df = check_contamination(
        docs, create_df(spark, ITEM_SCHEMA, [(1, QUESTION_NGRAM)])
    )
    assert sorted(to_multiset(result_df, "key.doc_id", "n_hit", "n_near_hit")) == [
        (0, 13, 13),
        (2, 0, 15),
        (3, 0, 0),
    ]


def test_drops_documents_at_least_five_percent_contaminated(spark):
    retained_rows = [
        (1, f"{QUESTION_NGRAM} {generate_text(1, 248)}"),
        (2, "same id as a quotation"),
        *make_edge_case_rows(),
    ]
    dropped_rows = [
        (2, f"{generate_text(1, 247)} {QUESTION_NGRAM}"),
        (None, BENCHMARK_QUESTION),
        (None, BENCHMARK_QUESTION),
    ]
    result_df = drop_contaminated(
        documents(spark, retained_rows + dropped_rows),
        create_df(spark, ITEM_SCHEMA, [(1, BENCHMARK_QUESTION)]),
    )
    assert to_multiset(result_df) == to_multiset(documents(spark, retained_rows))


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_empty_corpus_or_benchmark_drops_nothing(spark, docs, items):
    assert drop_contaminated(
        documents(spark, docs), create_df(spark, ITEM_SCHEMA, items)
    ).count() == len(docs)

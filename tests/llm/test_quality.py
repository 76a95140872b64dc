import pytest

from stockferry.llm import queries
from stockferry.llm.quality import QualityRules, clean_documents, evaluate_documents
from stockferry.llm.sql import QUALITY_RESULTS_SQL
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    run_duckdb_query,
)
from tests.support import to_multiset

BOILERPLATE_TEXT = generate_text("menu", 40)


def shop(num_pages):
    """Return pages from one host that share a boilerplate menu and a footer varying in case, whitespace and numbers."""
    footers = ["Page {} of 9", "  PAGE\t{} of 10 "]
    return [
        (
            n,
            f"{BOILERPLATE_TEXT}\n{generate_text(n, 60)}\n\n{footers[n % 2].format(n)}",
            None,
            "shop",
        )
        for n in range(num_pages)
    ]


def test_report_matches_reference_sql(spark, small_dir):
    assert to_multiset(queries.judge_quality(spark, small_dir)) == run_duckdb_query(
        QUALITY_RESULTS_SQL, small_dir
    )


@pytest.mark.usefixtures("as_if_large")
def test_report_matches_reference_sql_on_edge_cases(spark, tmp_path):
    boundary_texts = [
        generate_text(0, 49),
        generate_text(0, 50),
        *(f"{'# ' * n_symbols}{generate_text(0, 30)}" for n_symbols in (30, 31)),
    ]
    null_host_rows = [(n, f"x\n{n}y") for n in range(70, 76)]
    docs = documents(
        spark,
        [
            *shop(6),
            *enumerate(boundary_texts, 50),
            *make_edge_case_rows(),
            *null_host_rows,
        ],
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(queries.judge_quality(spark, str(tmp_path))) == run_duckdb_query(
        QUALITY_RESULTS_SQL, documents=docs
    )


def test_removes_boilerplate_and_drops_mostly_boilerplate_documents(spark):
    duplicate_rows = [(n, generate_text("copy", 60)) for n in (*range(30, 40), 30)]
    unchanged_rows = [
        (20, f"{BOILERPLATE_TEXT}\n{generate_text(20, 30)}", None, "blog"),
        *duplicate_rows,
    ]
    mostly_boilerplate_row = (
        21,
        f"{BOILERPLATE_TEXT}\n{generate_text(21, 39)}",
        None,
        "shop",
    )
    cleaned_rows = [
        (n, f"{generate_text(n, 60)}\n", None, "shop", 540) for n in range(5)
    ]
    result_df = clean_documents(
        documents(
            spark,
            [*shop(5), *unchanged_rows, mostly_boilerplate_row, *make_edge_case_rows()],
        )
    )
    assert to_multiset(result_df) == to_multiset(
        documents(spark, cleaned_rows + unchanged_rows)
    )


def test_removes_interleaved_boilerplate_from_long_document(spark):
    content_words = generate_text("long", 300_000).split()
    lines = [
        " ".join(content_words[i : i + 5]) for i in range(0, len(content_words), 5)
    ]
    long_row = (50, "Page 1 of 9\n" + "\nPage 2 of 9\n".join(lines), None, "shop")
    result_df = clean_documents(documents(spark, [*shop(5), long_row])).filter(
        "doc_id = 50"
    )
    expected_text = "\n".join(lines)
    assert to_multiset(result_df, "text", "n_chars") == {
        (expected_text, len(expected_text)): 1
    }


def test_line_removal_plan_has_one_split_and_no_map_in_arrow(spark, capsys):
    clean_documents(documents(spark, shop(5))).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("split(") == 1 and "MapInArrow" not in plan


@pytest.mark.parametrize(
    "rules", [QualityRules(max_line_documents=5), QualityRules(max_line_share=0.5)]
)
def test_boilerplate_line_must_exceed_both_thresholds(spark, rules):
    docs = documents(
        spark,
        [*shop(5), *((n, generate_text(n, 60), None, "shop") for n in range(5, 10))],
    )
    assert to_multiset(
        evaluate_documents(docs, rules=rules), "n_removed_words", "kept"
    ) == {(0, True): 10}


def test_empty_input(spark):
    assert clean_documents(documents(spark, [])).collect() == []

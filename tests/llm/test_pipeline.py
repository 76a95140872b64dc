import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from stockferry.llm import queries
from tests.llm.corpus import ITEM_SCHEMA, documents, make_edge_case_rows, generate_text
from tests.support import to_multiset, create_df

BENCHMARK_QUESTION = generate_text("question", 20)


def run_pipeline(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, ITEM_SCHEMA, [(1, BENCHMARK_QUESTION)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return corpus_pipeline.run(spark, str(data_dir))


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The email address is fictitious.
    expected_texts = {n: generate_text(n, 80) for n in range(6)} | {
        10: generate_text(10, 200),
        20: f"{generate_text(20, 60)} [EMAIL]",
    }
    rows = [
        (n, f"Accept our cookies\n{expected_texts[n]}", "en", "shop") for n in range(6)
    ]
    rows += [(10, expected_texts[10])] * 2 + [
        (11, f"{expected_texts[10]} again"),
        (12, f"{generate_text(12, 60)} {BENCHMARK_QUESTION}"),
    ]
    rows += [
        (20, f"{generate_text(20, 60)} jo@example.com"),
        (21, "buy now " * 50),
        *make_edge_case_rows(),
    ]
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.BPE_TOKENIZER_FILE)
    )
    expected = [
        (n, zlib.crc32(np.array([*tokenizer.encode(text).ids, 0], "<u4")))
        for n, text in expected_texts.items()
    ]
    assert (
        sorted(
            to_multiset(
                run_pipeline(spark, tmp_path, rows), "doc_id", "ids_crc32"
            ).elements()
        )
        == expected
    )


def test_output_is_empty_when_all_documents_are_filtered_out(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, make_edge_case_rows()).collect() == []

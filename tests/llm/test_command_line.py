from stockferry.llm import queries
from stockferry.llm.__main__ import main
from tests.support import to_multiset


def test_writes_report_as_parquet(spark, small_dir, tmp_path):
    main(["scan-licenses", f"--corpus={small_dir}", f"--output={tmp_path}/report"])
    assert to_multiset(spark.read.parquet(f"{tmp_path}/report")) == to_multiset(
        queries.scan_licenses(spark, small_dir)
    )

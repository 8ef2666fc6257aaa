"""Test the command-line interface for corpus queries."""

import pyarrow.parquet as pq

from flagfall.llm.__main__ import main
from tests.llm.corpus import read_table_rows


def test_cli_writes_full_query_result(spark, small_dir, tmp_path):
    main(["page_texts", "--data", small_dir, "--output", str(tmp_path / "texts")])
    assert len(pq.read_table(tmp_path / "texts")) == len(
        read_table_rows(small_dir, "pages")
    )

"""Tests that the CLI forwards job options and writes the output."""

import json

import pyarrow as pa
import pyarrow.parquet as pq

from quireflow.llm import cli
from tests.llm.corpora import assert_same_rows


def test_judge_urls_reads_blocklist_from_text_file(spark, tmp_path):
    # Synthetic test URLs.
    urls = ["http://a.test/listed/", "http://a.test/other", "http://www.b.test/"]
    pq.write_table(pa.table({"page_id": [0, 1, 2], "url": urls}), tmp_path / "pages")
    (tmp_path / "list.txt").write_text("https://a.test/listed\n")
    options = json.dumps(
        {"listed": f"{tmp_path}/list.txt", "rules": [["block", "b.test"]]}
    )
    path_args = ["--input", f"{tmp_path}/pages", "--output", f"{tmp_path}/out"]
    cli.main(["judge-urls", *path_args, "--options", options])
    verdicts = pq.read_table(tmp_path / "out", columns=["page_id", "verdict"])
    assert_same_rows(verdicts, [(0, "block"), (1, "allow"), (2, "block")])

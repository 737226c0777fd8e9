"""Tests for the CLI jobs, chained so that each reads an upstream job's output."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from caseflow import cli
from caseflow.llm.__main__ import PARSER
from caseflow.llm.tokenizing import tokenizer_file
from tests.llm.support import encode_with_reference_tokenizer
from tests.support import data_dir, read_json


def run_cli(command):
    cli.main(f"{command} --show 0".split(), PARSER)


def test_token_counts_match_across_records_sequences_and_totals(spark, tmp_path):
    folder = data_dir("sf0.001")
    tokenizer = f"--tokenizer {tokenizer_file('byte_bpe_50k.json')}"
    run_cli(
        f"filter-quality --documents {folder}/documents.parquet --labels {folder}/labels.parquet --output {tmp_path}/a"
    )
    run_cli(f"drop-copies --documents {tmp_path}/a/documents --output {tmp_path}/b")
    run_cli(f"cut-repeats --documents {tmp_path}/b --window 20 --output {tmp_path}/c")
    run_cli(
        f"pack --documents {tmp_path}/c {tokenizer} --end-id 0 --tokens 512 --output {tmp_path}/packed"
    )
    run_cli(
        f"write-records --documents {tmp_path}/c {tokenizer} --end-id 0 --output {tmp_path}/records"
    )
    run_cli(
        f"update-token-totals --documents {tmp_path}/c {tokenizer} --ledger {tmp_path}/ledger --batch-id first"
    )
    texts = pq.read_table(tmp_path / "c")["text"].to_pylist()
    n_tokens = sum(
        map(len, encode_with_reference_tokenizer("byte_bpe_50k.json", texts))
    )
    assert 100 < len(texts) < 190
    assert (
        sum(
            pq.read_table(next(tmp_path.glob("ledger/batches/*/totals")))[
                "n_tokens"
            ].to_pylist()
        )
        == n_tokens
    )
    assert read_json(tmp_path / "records/manifest.json")["tokens"] == n_tokens + len(
        texts
    )
    assert sum(map(len, pq.read_table(tmp_path / "packed")["ids"].to_pylist())) == 4 * (
        n_tokens + len(texts)
    )


def test_quarantines_chat_records_with_unknown_layout(spark, tmp_path):
    # These chat records are synthetic.
    records = ['{"prompt": "Q", "completion": "A"}', '{"ask": "Q"}']
    pq.write_table(
        pa.table({"conv_id": [1, 2], "position": [0, 0], "record": records}),
        tmp_path / "chats.parquet",
    )
    run_cli(f"format-chats --chats {tmp_path}/chats.parquet --output {tmp_path}/out")
    assert pq.read_table(tmp_path / "out/formatted")["formatted"].to_pylist() == [
        "[INST]Q[/INST]<s>A</s>"
    ]
    assert pq.read_table(tmp_path / "out/unmapped")["paths"].to_pylist() == [["ask"]]


def test_rejects_output_path_that_overwrites_input(spark, tmp_path):
    with pytest.raises(ValueError, match="apart"):
        run_cli(
            f"drop-near-copies --documents {tmp_path} --output {tmp_path} --percent 90"
        )

"""Helpers for building small test corpora. All texts defined here are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caseflow.llm.tokenizing import tokenizer_file
from tests.support import data_dir

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r ",
    "one",
    "  spaced   out \n\n lines \r\n",
    "no break  and  other 　spaces\x85 \x1c x",
    "ÀÉ İstanbul ΟΔΟΣ é ́ ﬁ 漢字かな 🙂👍🏽 it's we'll 'd",
    "nul\x00byte <|endoftext|> </s> back\\slash ▁bar",
    "x" * 30_000,
]
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "digest",
    "kept",
    "intervals",
    "ids",
    "length",
    "offset",
    "component",
    "component_id",
    "n_words",
    "signals",
    "level",
    "stratum",
    "spans",
    "sketch",
    "quality",
    "_word",
    "_block",
    "_salt",
    "_listed",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    """Generate a random word sequence that is unique to the seed."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ne",
        "su",
        "tra",
        "ven",
        "dor",
        "pli",
        "ath",
        "er",
        "on",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_documents() -> list[Document]:
    """Return documents covering edge-case texts, a very long text, a duplicate row, and null and boundary IDs."""
    long_text = generate_text(0, 60_000)
    extra_docs = [
        (50, long_text),
        (51, generate_text(1, 80)),
        (51, generate_text(1, 80)),
        (None, generate_text(2, 70)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *extra_docs,
        (-(2**63), generate_text(3, 60)),
        (2**63 - 1, generate_text(4, 60)),
    ]


def create_corpus_df(
    spark: SparkSession, documents: Sequence[Document], partitions: int = 3
) -> DataFrame:
    """Create a corpus DataFrame with the standard columns, plus extras that collide with internal column names."""
    ids, texts = zip(*documents) if documents else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    standard_columns = [
        F.when(F.col("doc_id") % 3 != 0, "en").alias("lang"),
        F.when(F.col("doc_id") % 2 == 0, "web").alias("source"),
        F.length("text").cast("long").alias("n_chars"),
    ]
    conflicting_columns = [
        F.lit("clash").alias(name) for name in CONFLICTING_COLUMN_NAMES
    ]
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .select("*", *standard_columns, *conflicting_columns)
    )


def load_sample_documents(scale: str = "sf0.01") -> list[Document]:
    """Load (doc_id, text) pairs from the sample dataset at the given scale factor."""
    table = pq.read_table(f"{data_dir(scale)}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def encode_with_reference_tokenizer(
    name: str, texts: Iterable[str | None]
) -> list[list[int]]:
    """Encode each full text directly with the tokenizers library and return the token IDs."""
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples."""
    return [tuple(row) for row in df.collect()]


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in a data folder."""
    with duckdb.connect() as connection:
        for name in ("documents", "conversations"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()

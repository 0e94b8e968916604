"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.definitions import load_sql_definition

# Names that collide with operators' intermediate columns, differ from an input column only in case, or need quoting.
CONFLICTING_COLUMNS = (
    "key",
    "end",
    "rank",
    "lot",
    "found",
    "verdict",
    "features",
    "path",
    "count",
    "carried_2",
    "_slice",
    "TEXT",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ÉCOLE école 折り紙 😀",
    "nul\x00byte",
    "a\x0bb\x0cc\r\nd e",
    "x" * 5_000,
]


def generate_text(seed: object, num_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    """Return the text with up to `num_edits` random word substitutions, insertions or deletions."""
    rng = random.Random(str(seed))
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = [
            f"e{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def table(
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
    **extra_columns: Sequence,
) -> pa.Table:
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return pa.table(
        {
            "doc_id": ids,
            **{
                name: pa.array(values, pa.string())
                for name, values in {"text": texts, **extra_columns}.items()
            },
        }
    )


def create_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
    **extra_columns,
) -> DataFrame:
    return spark.createDataFrame(table(texts, ids, **extra_columns))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(result: DataFrame | pa.Table) -> None:
    result = result if isinstance(result, pa.Table) else result.toArrow()
    assert {name: set(result[name].to_pylist()) for name in CONFLICTING_COLUMNS} == {
        name: {name} for name in CONFLICTING_COLUMNS
    }


def write_corpus(
    folder: Path,
    texts: Sequence[str | None],
    benchmark_items: Sequence[str | None] = (),
    toxic_labels: Sequence = (),
) -> str:
    """Write the documents, benchmark and labels tables. Documents span three named sources and a null source."""
    sources = [
        ("web", "books", "web", "Émigré", None)[n % 5] for n in range(len(texts))
    ]
    pq.write_table(table(texts, source=sources), folder / "documents.parquet")
    pq.write_table(
        table(benchmark_items).rename_columns(["item_id", "text"]),
        folder / "benchmark.parquet",
    )
    labels = {
        "doc_id": pa.array(range(len(toxic_labels)), pa.int64()),
        "toxic": pa.array(toxic_labels, pa.int32()),
    }
    pq.write_table(pa.table(labels), folder / "labels.parquet")
    return str(folder)


def run_definition(name: str, source_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for view in ("documents", "benchmark"):
            connection.read_parquet(f"{source_dir}/{view}.parquet").create_view(view)
        return pa.table(connection.sql(load_sql_definition(name)))

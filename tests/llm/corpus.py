"""Helpers for building small synthetic corpora."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "lang": pa.string(),
    }
)

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row_key",
    "doc",
    "row",
    "words",
    "kept",
    "n_words",
    "host",
    "site",
    "removed",
    "count",
    "label",
    "a.b c",
)

EDGE_CASE_ROWS = [
    (9001, None, "odd", "en"),
    (9002, "", None, None),
    (9003, " \n\t\x0b\r ", "odd", "en"),
    (9004, "Éa ÉA éa\xa0no-break \u2003em \U0001f600\x00nul", "odd", None),
    (9005, "twice", "odd", "en"),
    (9005, "twice", "odd", "en"),
    (9005, "same id, other text", "odd", "en"),
    (None, "a text without an id", None, "en"),
]


def generate_text(n_words, seed):
    """Generate random words from a vocabulary large enough that texts do not share phrases by chance."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghiklmnoprstuvw", k=rng.randint(3, 7)))
        for _ in range(n_words)
    )


def _build_corpus_table(rows):
    return pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )


def documents(spark, rows):
    """Build a three-partition DataFrame with conflicting extra columns from full or partial (doc_id, text, source, lang) rows."""
    table = _build_corpus_table(rows)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def benchmark(spark, items):
    return spark.createDataFrame(_build_benchmark_table(items))


def _build_benchmark_table(items):
    return (
        _build_corpus_table(items)
        .select(["doc_id", "text"])
        .rename_columns(["item_id", "text"])
    )


def write_corpus(corpus_dir, rows, items=()):
    pq.write_table(_build_corpus_table(rows), corpus_dir / "documents.parquet")
    pq.write_table(_build_benchmark_table(items), corpus_dir / "benchmark.parquet")
    return str(corpus_dir)


def read_rows(corpus_dir):
    table = pq.read_table(Path(corpus_dir) / "documents.parquet", columns=_SCHEMA.names)
    return [tuple(row.values()) for row in table.to_pylist()]


def tokenize_lowercase(text):
    return re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def sort_rows(rows):
    """Sorted as ``tests.support.rows`` sorts."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])

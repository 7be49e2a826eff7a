"""Small test corpora for the text operators. All text is synthetic."""

import hashlib
import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerwood.llm.columns import WORD_PATTERN
from tests.support.tables import Rows

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "one",
    "Two words",
    "  MiXed\tCASE Éé İ ß\r\nlines  \n",
    "nul\x00byte and no-break space \x85\x1c",
    "日本語のテキスト 🙂 кириллица",
    "<s> </s> <unk> ▁marker ▁ <|endoftext|>",
]
# Names that the operators use for their intermediate columns.
CLASHING_COLUMNS = [
    "row",
    "key",
    "bytes",
    "spans",
    "count",
    "term",
    "value",
    "_slice",
    "a.b",
]


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate text by uniformly sampling a vocabulary of two- to six-letter words."""
    rng = random.Random(seed)
    word_rngs = (random.Random(rng.randrange(vocabulary)) for _ in range(num_words))
    return " ".join(
        "".join(r.choices("aeioubdgklmnrst", k=r.randint(2, 6))) for r in word_rngs
    )


def make_documents(
    texts: Iterable[str | None], first_id: int = 0, **columns: object
) -> Rows:
    return [
        {"doc_id": doc_id, "text": text, **columns}
        for doc_id, text in enumerate(texts, first_id)
    ]


def documents(spark: SparkSession, rows: Rows) -> DataFrame:
    """Create a documents DataFrame, filling missing columns with null."""
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def assert_clashing_columns_kept(rows: Rows) -> None:
    assert rows
    assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def write_corpus(folder: Path, docs: Rows, benchmark: Iterable[dict] = ()) -> str:
    pq.write_table(
        pa.Table.from_pylist(docs, DOCUMENTS_SCHEMA), folder / "documents.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist(list(benchmark), BENCHMARK_SCHEMA),
        folder / "benchmark.parquet",
    )
    return str(folder)


def split_words(text: str | None, pattern: str = WORD_PATTERN) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()

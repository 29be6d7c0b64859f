"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally. Input columns may collide with them.
CLASHING_COLUMNS = (
    "_lane block digest group id ids kept label language length matches node offset payload score"
    " spans start topic part rank route term value"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "?!",
    "x",
    "x" * 70_000,
    "\x00",
    "İ ß 漢字 🙂 é",
]


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ba ko ri tu me sa lin dor"
) -> str:
    """Generate random text with two to five syllables per word."""
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in ``text``."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = generate_text(rng, 1, "zy xu qe wo")
    return " ".join(words)


def table(
    spark: SparkSession, schema: dict[str, pa.DataType], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame with three partitions and add any missing ``CLASHING_COLUMNS``."""
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(schema))
    ).repartition(3)
    return df.withColumns(
        {c: lit("extra") for c in CLASHING_COLUMNS if c not in schema}
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], **extra_columns: pa.DataType
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any ``extra_columns``."""
    return table(
        spark, {"doc_id": pa.int64(), "text": pa.string(), **extra_columns}, rows
    )

"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names used by the operators, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "key bucket content document fingerprint kept label line node position row score shard size"
    " token_ids n_tokens evidence _salt _range"
).split()


def words_of(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def generate_words(
    rng: random.Random, count: int, vocab_size: int = 3_000
) -> list[str]:
    """Generate synthetic words with a Zipf-like frequency distribution."""
    syllables = "ba de fi go hu ka le mi no pu".split()
    ranks = (int(vocab_size ** rng.random()) for _ in range(count))
    return ["".join(syllables[int(digit)] for digit in str(rank)) for rank in ranks]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame, adding any ``CONFLICTING_COLUMNS`` not in the schema."""
    names, rows = re.findall(r"(?:^|, )(\w+) ", schema), list(rows)
    columns = {name: [row[index] for row in rows] for index, name in enumerate(names)}
    df = spark.createDataFrame(pa.table(columns) if rows else [], schema).repartition(3)
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in names}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a test DataFrame from ``(doc_id, text)`` rows."""
    return table(spark, "doc_id long, text string", rows)


def get_python_plan_nodes(df: DataFrame) -> list[str]:
    """Return the query plan nodes that run Python on the executors."""
    return re.findall(
        r"\w*(?:Python|Pandas|InArrow)\w*", df._jdf.queryExecution().toString()
    )

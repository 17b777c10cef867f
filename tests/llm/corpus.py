"""Builders for small test corpora. All texts, addresses and conversations in these tests are synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """row line lines gone root node _node count first score seen hash position block word bucket key
label fingerprint host site prior part rank length""".split()


def table(spark: SparkSession, rows: list[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as 'id long, name string'."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_documents_df(spark: SparkSession, texts: list) -> DataFrame:
    """Create a documents DataFrame from (id, text) pairs or plain texts, which use their list index as the id."""
    rows = [
        text if isinstance(text, tuple) else (index, text)
        for index, text in enumerate(texts)
    ]
    return table(spark, rows, "doc_id long, text string")


def labels(spark: SparkSession, label_values: list) -> DataFrame:
    """Create a labels DataFrame with sequential document ids starting at 0."""
    return table(spark, list(enumerate(label_values)), "doc_id long, label int")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Prepend literal columns for testing name collisions. Each column's value is its own name."""
    return df.select(
        *(lit(name).alias(name) for name in (*CONFLICTING_COLUMN_NAMES, "a.b c")), "*"
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate text made of random words of two to four syllables."""
    rng = Random(seed)

    def generate_syllable() -> str:
        return rng.choice("bdfgklmnprstvz") + rng.choice("aeiou")

    return " ".join(
        "".join(generate_syllable() for _ in range(rng.randint(2, 4)))
        for _ in range(num_words)
    )

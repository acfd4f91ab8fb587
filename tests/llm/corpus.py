"""Builders for small test corpora. All text is synthetic."""

import random
from contextlib import contextmanager

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit

from tests.comparing import assert_same_rows
from tests.sessions import configured

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that collide with the operators' output and intermediate columns.
CLASHING_COLUMNS = """
    block by capture component_id content count document entry fingerprint first ids item_id kept
    length offset piece point position queries row_number rule scope score shard shift size slot
    start stretches tail token variant words
""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "12 34 !",
    "Éé ß İ 😀 é\x00\x1f z",
]

_SYLLABLES = "th er on an re he in ed nd ha at en es or nt ea ti st".split()


def words(seed, num_words: int, syllables=tuple(_SYLLABLES)) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_prose(seed, num_words: int = 120, syllables=tuple(_SYLLABLES)) -> str:
    """Generate random text with eight words per sentence and five sentences per line."""
    sampled_words = words(seed, num_words, syllables)
    sentences = [
        " ".join(sampled_words[i : i + 8]).capitalize() + "."
        for i in range(0, num_words, 8)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 5]) for i in range(0, len(sentences), 5)
    )


def documents(spark, rows):
    """Build a documents DataFrame with clashing columns, padding short rows with nulls."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row)) for row in rows], DOCUMENTS
    )
    return with_clashing_columns(spark.createDataFrame(table))


def with_clashing_columns(df):
    return df.withColumns(
        {name: lit("mine") for name in CLASHING_COLUMNS if name not in df.columns}
    )


@contextmanager
def without_broadcasts(spark):
    """Disable automatic broadcast joins so small tables use the same joins as large ones."""
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def assert_matches_sql(result_df, data_dir, sql: str) -> None:
    with duckdb.connect() as conn:
        for table in ("documents", "pages", "benchmark"):
            conn.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = conn.sql(sql).to_arrow_table()
    actual = result_df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)

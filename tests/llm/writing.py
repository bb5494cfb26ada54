"""Text generators and DataFrame helpers for tests. All text, including junk, is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ché ñon".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "Two words",
    "ÉCOLE İstanbul ǅ ß 🙂🙂 漢字 e\u0301",
    "no\u00a0break\u2003em\u0085next\x1cfile \x00 nul",
    "  spaces  around \n\n and\r\nwithin  ",
    "same line\nsame line\n \n \nsame line \nsame line",
    "a b c a b c a b c #*$%&|<> a b",
    "x" * 5000,
]


def make_prose(rng: random.Random, n_words: int) -> str:
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return " ".join(word + rng.choice(["", "", "", "", ",", "."]) for word in words)


def make_junk(rng: random.Random, n_words: int) -> str:
    words = make_prose(rng, n_words).split()
    return rng.choice(
        [
            " | ".join(words),
            "### ".join(words),
            "!! ".join(words).upper(),
            " ".join(word for word in words[: n_words // 12] for _ in range(12)),
        ]
    )


def make_oversized_text() -> str:
    """Return a text that exceeds the chunk size, forcing it into its own chunk."""
    return make_prose(random.Random(99), 380_000)


def make_labelled_texts(seed: int, count: int) -> list[tuple[str, int]]:
    """Return (text, label) pairs where every fourth text is junk (0) and the rest are prose (1)."""
    rng = random.Random(seed)
    return [
        (
            (make_prose(rng, rng.randint(80, 300)), 1)
            if n % 4
            else (make_junk(rng, rng.randint(80, 300)), 0)
        )
        for n in range(count)
    ]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame of long, string and boolean columns via Arrow, without starting Python workers."""
    arrow_types = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    arrow_schema = pa.schema(
        [
            (name, arrow_types[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts), "doc_id long, text string")


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key]))

"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "en": "the and ing er th on tion ed ly wh st ble".split(),
    "de": "sch ung keit ein ch ü ö tz pf ver ge ß".split(),
    "es": "ción ado que ñ os as rr ll mente í ja bo".split(),
}

# Column names that the operators use internally, plus some that require quoting.
COLLIDING_COLUMN_NAMES = tuple(
    "row node document leaf Draw pool content tokens words found score secrets a.b x`y".split()
)


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" ", " ", " ", " ", ", ", ".\n"]) for word in words
    ).strip()


def reference_tokenize(text: str | None) -> list[str]:
    """Split text into runs of digits, letters and non-ASCII characters, lowercasing only A-Z."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) edge cases: null, empty, blank and long texts; duplicate rows; repeated, null and extreme ids."""
    return [
        (-5, None),
        (1001, ""),
        (1002, " \t\n "),
        (1003, generate_text(1, 30_000)),
        (1004, "x" * 3000),
        (1005, "Ünïcödé 東京 🙂\u00a0e\u0301 \x00 <|endoftext|>"),
        (1006, generate_text(2, 40)),
        (1006, generate_text(2, 40)),
        (1006, generate_text(3, 40)),
        (None, generate_text(4, 40)),
        (None, None),
        (2**63 - 1, "one two"),
    ]


def table(
    spark: SparkSession, fields: dict[str, pa.DataType], rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame with `fields` followed by `COLLIDING_COLUMN_NAMES`. Missing values in `rows` are null."""
    schema = pa.schema(fields | {name: pa.string() for name in COLLIDING_COLUMN_NAMES})
    records = [
        dict(zip(fields, row)) | {name: name for name in COLLIDING_COLUMN_NAMES}
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text, lang, source) tuples. The last two values are optional."""
    string = pa.string()
    return table(
        spark,
        {
            "doc_id": pa.int64(),
            "text": string,
            "lang": string,
            "source": string,
            "n_chars": pa.int64(),
        },
        rows,
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

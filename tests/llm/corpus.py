"""Small synthetic corpora for tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu an er in on st".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences and lines of synthetic words. Texts from different seeds share no word 5-grams."""
    rng = random.Random(str(seed))
    separators = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2], k=num_words)
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + sep
        for sep in separators
    ).rstrip()


# Nulls, empty and blank text, duplicate rows and IDs, unusual characters and very long text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n "),
    (4, "one"),
    (5, generate_text(905, 40)),
    (5, generate_text(905, 40)),
    (5, generate_text(906, 40)),
    (6, generate_text(905, 40)),
    (None, generate_text(907, 40)),
    (None, None),
    (7, "12 34 -- !!"),
    (8, "Ünïcödé  日本語のテキスト 🙂\x00 İ  \u0085 end"),
    (9, generate_text(908, 60_000)),
    (10, "x1" * 3_000),
]


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]], **extra_cols: object
) -> DataFrame:
    """Build a DataFrame of `doc_id` and `text`, with a constant column for each entry in `extra_cols`."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    return spark.createDataFrame(
        pa.table(
            columns | {name: pa.repeat(v, len(rows)) for name, v in extra_cols.items()}
        )
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)

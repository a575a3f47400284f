"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "rank count row key keys words spans rest shared start length ids label score component host"
    " original blocks matches payload code joined_id n_words position a.b"
    " is_listed block id value _metadata"
).split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "x",
    "It's  a   test.\n\n  Naïve café, 漢字 　ＡＢ 🙂!?  <|endoftext|>  end. \n",
    "y" * 70_000,
    "la " * 400,
)


def words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of `doc_id` and `text`, plus conflicting columns."""
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def with_edge_case_rows(
    texts: Iterable[str | None],
) -> tuple[list[tuple], dict[int, str]]:
    """Return rows with edge cases, duplicates and a null ID added, and the expected text by ID."""
    rows = [(3 * i - 6, text) for i, text in enumerate([*texts, *EDGE_CASE_TEXTS])]
    expected_texts = {doc_id: text or "" for doc_id, text in rows}
    return [
        *rows,
        rows[0],
        rows[-1],
        (rows[1][0], None),
        (None, rows[0][1]),
    ], expected_texts

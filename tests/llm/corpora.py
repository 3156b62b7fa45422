"""Small synthetic test corpora and helpers for comparing results."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession

from ringledger.llm.texts import WORD
from tests.support import assert_same_rows, create_df, collect_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "\n\n",
    "one",
    "One",
    "é ß 日本語 🙂",
    "a\x00b\x0bc\u00a0d\r\n",
    "x" * 700,
    "la " * 150,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD, text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_prose(rng: random.Random, word_count: int) -> str:
    syllables = ["ka", "lo", "mi", "Ré", "su", "ßa", "ten", "vo"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(word_count)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n", "\t "], [20, 2, 2, 1])[0]
        for word in words
    ).rstrip()


def mutate_text(rng: random.Random, text: str, edit_count: int) -> str:
    for _ in range(edit_count):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", "q", "ü", " "])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def generate_corpus_with_duplicates(seed: int = 0) -> list[tuple[int, str | None]]:
    """Generate a corpus with random IDs, exact duplicates, near-duplicate chains, a shared passage and edge cases."""
    rng = random.Random(seed)
    texts = [generate_prose(rng, rng.randint(1, 160)) for _ in range(40)]
    passage = generate_prose(rng, 45)
    texts += [
        f"{generate_prose(rng, 12)} {passage} {generate_prose(rng, 12)}"
        for _ in range(25)
    ]
    for _ in range(90):
        texts.append(mutate_text(rng, rng.choice(texts), rng.randint(0, 4)))
    texts += EDGE_CASE_TEXTS * 2 + [
        "ab" * 3_000,
        f"{texts[0]} {texts[1]} {texts[0]}",
        generate_prose(rng, 40_000),
    ]
    return list(zip(rng.sample(range(-50, 1 << 40), len(texts)), texts))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows).repartition(3)


def assert_matches_corpus_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that `result` matches the DuckDB query, comparing only the columns the query returns."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.execute(query).fetchall()
        assert_same_rows(
            collect_rows(result.select(*(name for name, *_ in connection.description))),
            expected,
        )

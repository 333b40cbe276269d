"""Builders for small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support.rows import make_dataframe

# Names that the operators use for intermediate or output columns.
CLASHING_NAMES = """
    a b block bucket bytes class class_id contaminated count cut doc draw epochs found group hash id
    items kept lang_pred line n_hit n_words place rejected removed_lines role row rule score secrets
    shard size slot start target term text_hash words
""".split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "aa"
    source: str | None = "web"


def documents(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Build a documents DataFrame with extra columns to expose name collisions and type issues."""
    rows = [(*doc, None if doc.text is None else len(doc.text)) for doc in docs]
    df = make_dataframe(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        rows,
    )
    extra_columns = [
        lit("extra").alias(name) for name in [*CLASHING_NAMES, "dotted.name"]
    ]
    return df.repartition(3).select(
        "*", *extra_columns, create_map(lit(1), lit(2)).alias("map")
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def random_words(
    rng: random.Random, count: int, alphabet: str = "aeiklmnostu"
) -> list[str]:
    """Generate random words of one to six letters, so short words repeat and long ones are rare."""
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(count)]


def random_text(rng: random.Random, count: int, alphabet: str = "aeiklmnostu") -> str:
    """Generate text with `count` random words, averaging twelve per line."""
    separators = rng.choices(" \n", [11, 1], k=count)
    return "".join(
        map("".join, zip(random_words(rng, count, alphabet), separators))
    ).strip()


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with `num_edits` random replacements, insertions or deletions."""
    words = list(words)
    for _ in range(num_edits):
        index, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[index : index + num_deleted] = [
            f"edit{rng.getrandbits(30)}"
        ] * num_inserted
    return words


EDGE_CASE_DOCS = [
    Doc(9001, None),
    Doc(9002, ""),
    Doc(9003, " \t\r\n\x0b\x0c\n"),
    Doc(9004, "One"),
    Doc(None, "a text that has no id at all", None, None),
    *[Doc(9005, "this row is there three times\nthis row is there three times")] * 3,
    Doc(9006, "one id for two texts"),
    Doc(9006, "two texts under one id, which is odd"),
    Doc(
        9007,
        "\U0001f600 İstanbul ÉTÉ été no break wide space nul\x00 \x1c\x85",
        "aa",
        None,
    ),
    Doc(-9008, random_text(random.Random(0), 30_000)),
    Doc(2**40, "again " * 20_000),
]

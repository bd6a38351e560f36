"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "  padded\t\twords \n",
    "no\u00a0break\u2003space \x1c\x85 stays inside",
    "ñandú 𝄞 日本語のテキスト e\u0301 \x00 ▁mark",
    "x" * 5000,
]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za ché ßü".split()


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate random words of one to three syllables. Shorter words repeat more often."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def text(seed: int, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def apply_random_edits(words: Sequence[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of `words` with random substitutions, deletions and insertions."""
    rng, words = random.Random(seed), list(words)
    for edit in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[], [f"new{seed}x{edit}"], [words[pos], f"new{seed}"]]
        )
    return words


def words_in(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartrank.functions.frames import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ku ta to na mi".split(),
    "bb": "sch ung ber lich ü ei".split(),
    "cc": "é eau oi que ment".split(),
}
# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = "row size rank range key count score kept fingerprint start length features _salt first a.b".split()


def split_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", ascii_lower(text))


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(rng: Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    full_rows = (
        (*row, *("aa", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    )
    return create_small_df(spark, full_rows, DOCUMENT_SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

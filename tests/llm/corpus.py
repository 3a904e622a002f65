"""Synthetic texts and DataFrames for testing the corpus operators."""

from __future__ import annotations

import random
import re

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"

SYLLABLES = {
    "ka": ["ka", "ri", "to", "mu", "sen", "ya", "no", "shi", "ku", "ze"],
    "br": ["br", "öl", "sch", "ung", "ei", "tz", "ach", "er", "pf", "ü"],
    "жу": ["жу", "ра", "ко", "ни", "ст", "ов", "ль", "да", "ше", "мы"],
}

# Null, empty, blank, punctuation-only, non-ASCII and very long texts, plus a single long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "...",
    "a",
    "nul\x00inside a\x00 a",
    "É é É ▁ 😀 漢字 İ x",
    "x" * 70_000,
    "one two three four five six seven " * 40_000,
]


def generate_text(rng: random.Random, n_words: int, lang: str = "ka") -> str:
    """Generate ``n_words`` random words in the synthetic language ``lang``."""
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(spark, texts, lang="ka"):
    """Create a documents DataFrame from ``texts``, using each text's index as its ``doc_id``."""
    return spark.createDataFrame(
        [(i, text, lang) for i, text in enumerate(texts)], DOCUMENTS_SCHEMA
    )


def collect_by_id(df, id_column="doc_id"):
    rows = df.collect()
    rows_by_id = {row[id_column]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id

"""Small made-up corpora with the odd rows that real tables hold."""

from __future__ import annotations

import pytest

SENTENCES = {
    "en": "the little boat went down the river and the people on the shore were waving at it with their hats ",
    "de": "der kleine Hund lief durch den Wald und suchte nach seinem Freund, der schon lange nicht mehr da war ",
}


def prose(language: str, number: int, words: int = 60) -> str:
    """Made-up prose: the language's words in an order that depends on the number."""
    known = SENTENCES[language].split()
    return " ".join(known[(i * (number % 7 + 3) + i * i % 11 + number) % len(known)] for i in range(words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """NULLs in every column, an empty and a very long text, ties and a repeated
    row, and columns whose names the operators use themselves."""
    rows = [
        (1, prose("en", 1), "en", "a", 7),
        (1, prose("en", 1), "en", "a", 7),
        (2, None, None, None, None),
        (3, "", "en", "a", 0),
        (4, "   \n\t ", "de", "a", 6),
        (5, "wort " * 60_000, "de", "b", 300_000),
        (6, "12345 !!", None, "b", 8),
        (7, prose("de", 2), "de", "b", 1),
        (None, prose("de", 3), "de", "b", 1),
    ]
    rows = [(*r, "x", 1, 1.0) for r in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, key string, place int, score double")

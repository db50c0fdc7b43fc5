"""Small tables for the corpus operators, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the river stone of light and a morning walked over green hills to find water where birds sing in cold wind".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def odd_documents(spark):
    """Nulls in every column, empty and blank texts, repeated rows and ids, one long text."""
    text = prose(1, 80)
    rows = [
        (1, text, "en", "a", 5),
        (2, text, "en", "a", None),
        (2, text, "en", "a", None),
        (3, None, None, None, None),
        (4, "", "en", "b", 0),
        (5, " \n\t ", None, "b", 4),
        (None, prose(2, 60), "en", None, 1),
        (6, prose(3, 30_000), "en", "b", 1),
        (6, "12 34 !!", "en", "c", 1),
        (7, "über ñ 漢字 😀 " * 20, "de", "c", 1),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)

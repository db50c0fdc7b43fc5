"""Rule-based quality filter, evaluated as one Spark projection per document.

Each rule is a ratio with an allowed range. The whole table of rules compiles
into column expressions, so no Python runs on the executors and nothing is
shuffled: the cost of a document depends on its own length alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.shared import let, words_of

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"

#: Frequent function words of the four languages the default rules serve.
STOP_WORDS = (
    "the of and to in is that was for it with as on be are this by at from or an not "
    "der die das und ist von zu den mit sich des auf für im dem nicht ein eine als auch "
    "le la les de des et un une est que en du dans pour qui sur au par il pas "
    "el los las del y que en un una es por con para se no su al como"
).split()


@dataclass(frozen=True)
class Rule:
    """Keep a document only while ``low <= measure / base <= high``."""

    measure: str
    base: str
    low: float = 0.0
    high: float = float("inf")


#: Production thresholds: mean word length, symbols and stop words per word, repeated lines.
DEFAULT_RULES = (
    Rule("word_chars", "n_words", 2.0, 15.0),
    Rule("n_symbols", "n_words", high=0.3),
    Rule("n_stop_words", "n_words", low=0.02),
    Rule("n_dup_lines", "n_lines", high=0.5),
)


def window_keys(words: Column, width: int = 3) -> Column:
    """One sorted number per window of ``width`` words: its hash in the high part, its position in the low part.

    Equal windows stand side by side in the result. Its numbers are never null,
    which lets Spark sort them as plain machine words.
    """
    def keys(n: Column) -> Column:
        def key(room: Column, i: Column) -> Column:
            window = F.xxhash64(*(F.get(words, i + d) for d in range(width)))
            return F.coalesce(F.pmod(window, room) * n + i, F.lit(0).cast("long"))

        places = F.sequence(F.lit(0), n.cast("int") - 1)
        return let(F.floor(F.lit(2**62) / n).cast("long"), lambda room: F.transform(places, lambda i: key(room, i)))

    n = F.size(words).cast("long") - (width - 1)
    return F.when(n > 1, F.sort_array(let(n, keys))).otherwise(F.array().cast("array<bigint>"))


def repeated_window_words(words: Column, keys: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that the text holds twice or more.

    ``keys`` are the ``window_keys`` of ``words``. Neighbours count as equal only
    if their words are, so a collision of hashes adds nothing.
    """
    def same(n: Column, i: Column) -> Column:
        a, b = F.get(keys, i), F.get(keys, i + 1)
        equal = (b - a < n) & (a - a % n == b - b % n)
        for d in range(width):
            equal = equal & (F.get(words, (a % n + d).cast("int")) == F.get(words, (b % n + d).cast("int")))
        return equal

    n = F.size(keys).cast("long")
    hits = let(n, lambda n: F.filter(F.sequence(F.lit(0), n.cast("int") - 2), lambda i: same(n, i)))
    starts = F.flatten(F.transform(hits, lambda i: F.array(F.get(keys, i) % n, F.get(keys, i + 1) % n)))
    spread = F.transform(starts, lambda p: F.array(*(p + d for d in range(width))))
    return F.when(n > 1, F.size(F.array_distinct(F.flatten(spread)))).otherwise(0).cast("long")


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its counts; a null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    words, lines = F.col("words"), F.col("lines")
    has_word = lambda line: F.length(F.btrim(line, F.lit(WHITE_SPACE))) > 0
    split = docs.select(
        F.col(id_col).alias("doc_id"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        words_of(text).alias("words"),
        F.filter(F.split(text, "\n"), has_word).alias("lines"),
    )
    return split.withColumn("keys", window_keys(words)).select(
        "doc_id",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeated_window_words(words, F.col("keys")).alias("n_repeat_words"),
        F.size(lines).cast("long").alias("n_lines"),
        F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
    )


def passes(rules: tuple[Rule, ...]) -> Column:
    """The table of rules as one condition over the measured columns; an empty base passes."""
    keep = F.lit(True)
    for rule in rules:
        ratio = F.col(rule.measure) / F.greatest(F.col(rule.base), F.lit(1))
        keep = keep & ratio.between(rule.low, rule.high)
    return keep


def judge(
    docs: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Measure every document and decide whether to keep it.

    ``base_failed`` marks texts that are too short or mostly repeat themselves;
    they are never kept. Null and empty texts have no words and so fail.
    Repeated rows are judged one by one; other columns are ignored.
    """
    n = F.col("n_words")
    failed = (n < min_words) | (F.col("n_repeat_words") * 100 > n * max_repeat_percent)
    return measured(docs).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & passes(rules))

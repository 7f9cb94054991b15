"""Filter documents by text statistics, with thresholds that each language and source sets itself.

Fixed rules drop very short texts and texts that mostly repeat themselves.
Other measures differ between languages and sources, so their limits come from
the documents: a mergeable quantile sketch of each measure is kept for each
language and source, and a text fails if it lies far above the group's median,
in units of the distance from the median to the upper quartile. A small margin
keeps groups without any spread from failing over trifles.

All of it is column expressions. Only sketches are shuffled, one for each
group and task, so the size of a group doesn't matter.

Rows without a language or source form groups of their own. A null text has no
words and fails. Rows with equal ids are judged each by itself, and no rows give
no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.groups import materialize

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
#: Hundredths of a text's words that may lie in repeated stretches of five.
MAX_REPEATED = 20
WINDOW = 5
#: For each measure, the least distance above the median that fails.
MARGINS = {"symbol_share": 0.05, "duplicate_lines": 0.25, "word_length": 8.0}
#: Spreads above the median that are still accepted.
SPREADS = 8.0


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value computed once for each row."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(hashes: Column) -> Column:
    """Words covered by windows of five that occur more than once, from the hashes of the words in order."""
    n = F.size(hashes)
    windows = F.transform(F.sequence(F.lit(0), n - WINDOW), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def covered(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(order: Column) -> Column:
            again = F.filter(order, lambda x, k: (F.get(order, k - 1)["h"] == x["h"]) | F.coalesce(F.get(order, k + 1)["h"] == x["h"], F.lit(False)))
            return F.array_sort(F.transform(again, lambda x: x["i"]))

        def total(at: Column) -> Column:
            gaps = F.transform(at, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW))))
            return F.aggregate(gaps, F.lit(0), lambda a, b: a + b)

        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(_let(_let(ordered, places), total))

    return F.when(n <= WINDOW, F.lit(0)).otherwise(_let(windows, covered))


def text_measures(text: Column) -> dict[str, Column]:
    """Counts of words, their characters, symbols, repeated lines and repeated words of a text without nulls."""
    inner = F.btrim(text, F.lit(SPACES))
    hashes = F.when(inner == "", F.array().cast("array<bigint>")).otherwise(F.transform(F.split(inner, f"[{SPACES}]+"), lambda w: F.xxhash64(w)))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, SPACES, "")) > 0)
    return {
        "words": _let(hashes, lambda h: F.struct(F.size(h).alias("n"), _repeated_words(h).alias("repeated"))),
        "word_chars": F.length(F.translate(text, SPACES, "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_lines": F.size(lines),
    }


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measures and verdict for each row of columns ``doc_id``, ``text``, ``lang`` and ``source``.

    ``base_failed`` says whether the fixed rules fail a text, ``failed`` which
    measures lie beyond their group's limits, and ``kept`` that neither holds.
    """
    measured = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"))
    measured = measured.select("doc_id", "lang", "source", *[c.alias(k) for k, c in text_measures(F.col("text")).items()])
    measured = measured.withColumns({"n_words": F.col("words.n"), "n_repeat_words": F.col("words.repeated")})
    some = F.greatest("n_words", F.lit(1))
    measured = measured.withColumns({
        "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "duplicate_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "word_length": F.col("word_chars") / some,
        "base_failed": (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED),
    })
    measured = materialize(measured.drop("words"))  # sketches and verdicts both need the measures, which cost much more than to keep them
    sketches = measured.filter("n_words > 0").groupBy("lang", "source").agg(*[F.kll_sketch_agg_double(m).alias(m) for m in MARGINS])

    def limit(m: str) -> Column:
        middle, upper = (F.kll_sketch_get_quantile_double(m, F.lit(q)) for q in (0.5, 0.75))
        return (middle + F.greatest(F.lit(MARGINS[m]), SPREADS * (upper - middle))).alias(f"{m}_limit")

    limits = sketches.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *[limit(m) for m in MARGINS])
    judged = measured.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
    failed = F.array_compact(F.array(*[F.when(F.col(m) > F.col(f"{m}_limit"), F.lit(m)) for m in MARGINS]))
    counts = [F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *counts, "base_failed", (~F.col("base_failed") & (F.size(failed) == 0)).alias("kept"), failed.alias("failed"))

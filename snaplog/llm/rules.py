"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a built-in expression over the whole text of one row, so the
rules run where the text is read, without a shuffle or a user function.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import let, words

#: Languages whose function words are listed.
LISTED_LANGUAGES = ("en", "fr", "de", "es")
#: Frequent function words of these languages.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was were with "
    "au aux avec ce dans de des du elle en est et la le les ne par pas pour que qui sur un une "
    "als auf das dem den der die ein eine für im ist mit nicht sich und von zu "
    "al como con del el es la las lo los no para por se su una y"
).split()


class Rule(NamedTuple):
    """A document passes if ``measure`` lies within ``least`` and ``most``; None leaves a side open."""

    name: str
    measure: str
    least: float | None
    most: float | None


#: What ordinary prose satisfies. Ratios are per word or per line that has a word.
PROSE_RULES = (
    Rule("word_length", "mean_word_chars", 2.0, 12.0),
    Rule("symbols", "symbols_per_word", None, 0.25),
    Rule("stop_words", "stop_word_ratio", 0.04, None),
    Rule("repeated_lines", "dup_line_ratio", None, 0.5),
)


def _repeat_words(tokens: Column) -> Column:
    """How many words lie in a three-word window that the text has more than once."""

    def covered(hashes: Column) -> Column:
        # Sorting the hashes with the window's number in their low bits brings
        # equal windows together; whole hashes are compared afterwards.
        room = F.pow(F.lit(2), F.ceil(F.log2(F.size(hashes)))).cast("long")
        order = let(room, lambda r: F.transform(
            F.sort_array(F.transform(hashes, lambda h, i: h - F.pmod(h, r) + i)), lambda x: F.pmod(x, r).cast("int")))
        starts = let(order, lambda o: F.filter(o, lambda i, k: F.coalesce(
            (F.get(hashes, i) == F.get(hashes, F.get(o, k - 1))) | (F.get(hashes, i) == F.get(hashes, F.get(o, k + 1))), F.lit(False))))
        positions = F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))
        # Most texts repeat no window at all and skip the sort.
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(F.size(F.array_distinct(positions)))

    windows = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(tokens) - 3, F.lit(0))),
        lambda i: F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)),
    )
    return F.when(F.size(tokens) < 4, 0).otherwise(let(windows, covered))


def measure(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """A struct of counts over the whole text; null and empty texts count zero throughout."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))).alias("lines"),
        _repeat_words(w).cast("long").alias("n_repeat_words"),
        F.size(F.filter(w, lambda x: F.lower(x).isin(*stop_words))).cast("long").alias("n_stop_words"),
    ))


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = PROSE_RULES, text: str = "text", min_words: int = 50,
                max_repeat_percent: int = 50, stop_words: Sequence[str] = STOP_WORDS, lang: str | None = None) -> DataFrame:
    """Measure every document and decide whether it stays.

    Returns the columns of ``docs`` that don't clash with the result's own, and
    ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` (counts),
    ``base_failed`` (fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated three-word windows),
    ``failed_rules`` (names) and ``kept``. Null and empty texts have no words
    and fail. Rows are judged one by one: repeated rows get the same verdict. With ``lang``,
    a column of language codes, function words don't matter in languages that have no list.
    """
    listed = F.lit(True) if lang is None else F.coalesce(F.col(lang).isin(*LISTED_LANGUAGES), F.lit(True))

    def verdict(m: Column) -> Column:
        per_word = lambda count: count / F.greatest(m["n_words"], F.lit(1))
        measures = {
            "mean_word_chars": per_word(m["word_chars"]),
            "symbols_per_word": per_word(m["n_symbols"]),
            "stop_word_ratio": per_word(m["n_stop_words"]),
            "dup_line_ratio": m["lines"]["dup"] / F.greatest(m["lines"]["n"], F.lit(1)),
        }

        def broken(rule: Rule) -> Column:
            value = measures[rule.measure]
            low = F.lit(False) if rule.least is None else value < rule.least
            out = low if rule.most is None else low | (value > rule.most)
            return out & listed if rule.measure == "stop_word_ratio" else out

        failed = F.filter(F.array(*[F.when(broken(r), F.lit(r.name)) for r in rules]), lambda x: x.isNotNull())
        base = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat_percent * m["n_words"])
        return F.struct(
            m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"),
            m["lines"]["dup"].cast("long").alias("n_dup_lines"), m["n_repeat_words"].alias("n_repeat_words"),
            base.alias("base_failed"), failed.alias("failed_rules"), (~base & (F.size(failed) == 0)).alias("kept"))

    own = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "failed_rules", "kept")
    others = [c for c in docs.columns if c not in own]
    # One expression holds all results, so that a filter on any of them measures a text once.
    judged = docs.select(*others, let(measure(F.col(text), stop_words), verdict).alias("_verdict"))
    return judged.select(*others, *[F.col("_verdict")[c].alias(c) for c in own])

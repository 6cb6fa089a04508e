"""Rejecting documents by a table of thresholds on simple measures of their text.

The rules are data: a measure, and the least and greatest value that a good text has. :func:`apply_rules`
turns them into one projection of Spark's own functions, so no row leaves its task and no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlake.llm.storage import with_results

#: Words end at space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"

#: Frequent function words of English, German, French and Spanish; running text holds some of them in lower case.
STOP_WORDS = (
    "a", "and", "are", "as", "for", "from", "in", "is", "of", "on", "that", "the", "this", "to", "was", "with",
    "auf", "das", "dem", "den", "der", "die", "ein", "eine", "für", "im", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "dans", "de", "des", "du", "en", "est", "et", "la", "le", "les", "par", "pas", "pour", "que", "sur", "un", "une",
    "al", "con", "del", "el", "es", "las", "lo", "los", "no", "para", "por", "se", "su", "una", "y",
)

#: The measures that :func:`measures` counts, in this order.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stop_words")


@dataclass(frozen=True)
class Threshold:
    """A text passes when ``per * part`` is between ``least * whole`` and ``most * whole``; None leaves a side open.

    ``part`` and ``whole`` are names of :data:`COUNTS`; without ``whole`` the part itself is compared. All figures
    are whole numbers, so that no result hangs on rounding.
    """

    name: str
    part: str
    whole: str | None = None
    least: int | None = None
    most: int | None = None
    per: int = 1

    def broken(self) -> Column:
        value = F.col(self.part) * self.per
        whole = F.col(self.whole) if self.whole else F.lit(1)
        sides = [value < whole * self.least] if self.least is not None else []
        sides += [value > whole * self.most] if self.most is not None else []
        return reduce(lambda a, b: a | b, sides, F.lit(False))


#: Without these no text is worth keeping, whatever else a corpus asks for.
BASE_RULES = (
    Threshold("few_words", "n_words", least=50),
    Threshold("repeated_words", "n_repeat_words", "n_words", most=50, per=100),
)

#: What running text looks like.
TEXT_RULES = (
    Threshold("word_length", "word_chars", "n_words", least=2, most=15),
    Threshold("symbols", "n_symbols", "n_words", most=10, per=100),
    Threshold("stop_words", "n_stop_words", "n_words", least=3, per=100),
    Threshold("repeated_lines", "n_dup_lines", "n_lines", most=50, per=100),
)


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_in_repeats(words: Column, n: int = 3) -> Column:
    """How many of the words stand in a run of ``n`` words that the array holds twice or more.

    A sort of plain numbers, hash above place, leaves only runs that may repeat; those are compared word by word.
    """
    size = F.size(words) - n + 1
    place = (1 << 30) - 1  # an array has fewer words than this
    runs = F.arrays_zip(*[F.slice(words, k + 1, F.greatest(size, F.lit(0))) for k in range(n)])
    hashes = F.transform(runs, lambda run, i: F.xxhash64(run).bitwiseAND(~place).bitwiseOR(i.cast("long")))

    def alike(key):
        return lambda s: F.filter(s, lambda x, i: (key(x) == key(F.get(s, i - 1))) | (key(x) == key(F.get(s, i + 1))))

    suspects = F.transform(_bind(F.sort_array(hashes), alike(lambda x: F.shiftright(x, 30))), lambda x: x.bitwiseAND(place).cast("int"))
    spelt = F.transform(suspects, lambda i: F.struct(F.struct(*[F.get(words, i + k) for k in range(n)]).alias("run"), i.alias("at")))
    again = F.transform(_bind(F.sort_array(spelt), alike(lambda x: x["run"])), lambda x: x["at"])
    # A run covers its words up to the start of the next repeated one.
    reach = _bind(F.sort_array(again), lambda s: F.transform(s, lambda at, i: F.least(F.lit(n), F.coalesce(F.get(s, i + 1) - at, F.lit(n)))))
    return F.aggregate(reach, F.lit(0), lambda total, x: total + x)


def _measured(documents: DataFrame) -> DataFrame:
    """The documents as ``input``, and :data:`COUNTS` of their texts; NULL counts as empty."""
    text = F.coalesce(F.col("input.text"), F.lit(""))
    parts = documents.select(F.struct("*").alias("input")).select(
        "input", F.filter(F.split(text, SPACES), lambda word: word != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, "")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": words_in_repeats(F.col("words")),
        "n_lines": F.size("lines"),
        "n_stop_words": F.size(F.filter("words", lambda word: word.isin(*STOP_WORDS))),
    }
    return parts.select("input", *[counts[name].cast("long").alias(name) for name in COUNTS])


def apply_rules(documents: DataFrame, rules: Sequence[Threshold] = TEXT_RULES, base: Sequence[Threshold] = BASE_RULES) -> DataFrame:
    """Every document with the measures of its ``text`` and the rules that it breaks.

    Adds :data:`COUNTS`, ``base_failed`` (it breaks a rule of ``base``), ``broken`` (the names of all rules that it
    breaks) and ``kept`` (none); they replace input columns of those names. A NULL text counts as empty and has no
    words. Rows are judged one by one, so repeated rows and ids get equal results.
    """
    def names(of):
        return F.array_compact(F.array(*[F.when(rule.broken(), rule.name) for rule in of]))

    judged = _measured(documents).withColumns({"of_base": names(base), "of_text": names(rules)})
    return with_results(judged, documents.columns, {
        **{name: F.col(name) for name in COUNTS}, "base_failed": F.size("of_base") > 0,
        "broken": F.concat("of_base", "of_text"), "kept": F.size(F.concat("of_base", "of_text")) == 0})


def keep_by_rules(documents: DataFrame, rules: Sequence[Threshold] = TEXT_RULES, base: Sequence[Threshold] = BASE_RULES) -> DataFrame:
    """The documents that break no rule, with their own columns."""
    passed = apply_rules(documents.select(F.struct("*").alias("document"), "text"), rules, base).where("kept")
    return passed.select("document.*")

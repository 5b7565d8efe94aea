"""Quality rules on measured properties of a text, as one projection of built-in functions.

:data:`RULES` is a table of thresholds.  It is compiled into a single expression over the measures of
:func:`measures`; a text is kept when every measure lies within its bounds.  Repeated three-word windows are
found by sorting their 64-bit hashes within a text, so the work grows with the text's length, not its square.

Defined results: null and empty texts have no words, measure 0 everywhere and are not kept; repeated rows and
other columns stay.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from strata.llm.bound_columns import bind

_SPACE = r"[\x20\x09-\x0D]+"

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "be", "to", "of", "and", "that", "have", "with", "in", "is", "it", "for", "was", "on", "are", "as", "at", "this",
    "le", "la", "les", "des", "et", "un", "une", "du", "que", "qui", "dans", "pour", "est", "au", "sur", "par",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "im", "für", "auf", "ein", "eine", "sich", "nicht",
    "de", "el", "los", "las", "y", "en", "por", "con", "para", "del", "se", "al", "no", "su",
)


@dataclass(frozen=True)
class Rule:
    """Bounds of ``numerator / denominator``; no denominator means the measure itself."""

    name: str
    numerator: str
    denominator: str | None = None
    least: float | None = None
    most: float | None = None


#: A text breaks the base rules when it is short or consists mostly of repetition.
BASE_RULES = (
    Rule("length", "n_words", least=50),
    Rule("repetition", "n_repeat_words", "n_words", most=0.5),
)

#: Ratios per word and per line.
RULES = (
    Rule("word_length", "word_chars", "n_words", least=2.5, most=14),
    Rule("symbols", "n_symbols", "n_words", most=0.1),
    Rule("stop_words", "n_stop_words", "n_words", least=0.04),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
)


def _repeat_words(words: Column) -> Column:
    """Words within three-word windows that occur more than once."""
    n = F.size(words)
    windows = F.when(n > 3, F.transform(F.slice(words, F.lit(1), n - 2), lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = lambda s: F.filter(s, lambda x, k: (x.h == F.get(s, k - 1).h) | (x.h == F.get(s, k + 1).h))
        return bind(placed, lambda s: F.size(F.array_distinct(F.flatten(F.transform(repeated(s), lambda x: F.array(x.i, x.i + 1, x.i + 2))))))

    return F.coalesce(bind(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)), F.lit(0))


def measures(text: Column) -> Column:
    """A struct of counts: words, their characters, symbols, stop words, repeated words, lines and repeated lines."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, _SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return bind(words, lambda w: bind(lines, lambda x: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size(F.filter(w, lambda v: F.lower(v).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        _repeat_words(w).cast("long").alias("n_repeat_words"),
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))))


def passes(measured: Column, rules: tuple[Rule, ...]) -> Column:
    """Whether all measures lie within the bounds of ``rules``; products avoid dividing by zero."""
    out = F.lit(True)
    for rule in rules:
        value, unit = measured[rule.numerator], measured[rule.denominator] if rule.denominator else F.lit(1)
        if rule.least is not None:
            out &= value >= rule.least * unit
        if rule.most is not None:
            out &= value <= rule.most * unit
    return out


def judge_quality(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept`` to every document."""
    judged = bind(measures(F.col(text)), lambda m: F.struct(m.alias("m"), (~passes(m, BASE_RULES)).alias("failed"), passes(m, RULES).alias("passed")))
    return (documents.withColumn("_judged", judged)
            .withColumns({c: F.col(f"_judged.m.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_stop_words", "n_repeat_words", "n_lines", "n_dup_lines")}
                         | {"base_failed": F.col("_judged.failed"), "kept": ~F.col("_judged.failed") & F.col("_judged.passed")})
            .drop("_judged"))

"""Quality filtering: remove low-quality lines, then reject documents that lose too much text.

All rules are row-level built-in expressions, so they need no shuffle and no Python worker.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlab.llm.words import WORD_PATTERN, split_words

SYMBOL_PATTERN = r"[#*$%&|<>]"
# Terminal punctuation (Latin, CJK, Arabic or Indic), plus any closing quotes, brackets or spaces.
TERMINAL_PUNCTUATION_PATTERN = r"""[.!?…:;。！？؟।]["'”’»)\]」\s]*\z"""
# Separators between menu or breadcrumb entries.
MENU_SEPARATOR_PATTERN = r" [|>»›·•/] "
# Link and button labels, treated as navigation when they make up a whole line.
MENU_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases found in legal notices, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
)
_LINE_SUFFIX_CHARS = 16


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds."""

    max_symbol_share: float = 0.1
    # A line is a menu if it has at least two separators, and at least one per this many characters.
    menu_entry_chars: int = 30
    # Longer lines are treated as prose, even if they contain a boilerplate phrase.
    max_boilerplate_chars: int = 200

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_lost_share: float = 0.5


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules | None = None
) -> DataFrame:
    """Add cleaned text, quality metrics and a ``kept`` flag to each document.

    A line of ``text`` is removed if it fails a rule, and is counted under the first one it fails:

    - ``n_navigation_lines``: a menu, a breadcrumb trail or a link label.
    - ``n_boilerplate_lines``: a short line containing one of ``BOILERPLATE_PHRASES``.
    - ``n_punctuation_lines``: no terminal punctuation, or too many symbols.

    The remaining lines form ``clean_text``; ``lost_share`` is the fraction of characters removed.
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (duplicates of an earlier line) and
    ``n_repeat_words`` (words in a repeated n-gram) are computed on the original text.
    ``base_failed`` flags documents that are too short or too repetitive. Any other document is kept
    if it is within ``max_lost_share`` and still has at least ``min_words`` words.

    Lines with no words are retained and excluded from the line metrics. Null text is treated as
    empty, so its metrics are 0 and it is rejected. Rows are evaluated independently, without
    truncation or deduplication, and a value equal to a threshold passes. Empty input gives empty
    output. Input columns are preserved unless they share a name with an added column.
    """
    rules = rules or QualityRules()
    text = F.coalesce(F.col("text"), F.lit(""))
    parsed = docs.select(
        F.struct("*").alias("doc"),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
        split_words(text).alias("words"),
        F.transform(
            F.split(text, "\n"), lambda line: _classify_line(line, rules)
        ).alias("lines"),
    )
    # A generator is evaluated once per row, regardless of downstream filters and projections.
    metrics = parsed.select("doc", F.inline(F.array(_quality_metrics(rules))))
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    retains_enough = (F.col("lost_share") <= rules.max_lost_share) & (
        F.col("n_words") - F.col("n_lost_words") >= rules.min_words
    )
    flagged = metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & retains_enough}
    )
    added_cols = flagged.columns[1:]
    passthrough_cols = [
        F.col("doc")[name].alias(name) for name in docs.drop(*added_cols).columns
    ]
    return flagged.select(*passthrough_cols, *added_cols)


def _classify_line(line: Column, rules: QualityRules) -> Column:
    """Return a struct of the line's ``text`` and ``verdict``: blank, good, or the failed rule."""
    length = F.length(line)
    n_separators = F.regexp_count(line, F.lit(MENU_SEPARATOR_PATTERN))
    is_menu = n_separators >= F.greatest(F.lit(2), length / rules.menu_entry_chars)
    is_label = line.rlike(
        rf"(?i)\A[\s\p{{Punct}}]*+({'|'.join(MENU_LABELS)})[\s\p{{Punct}}]*\z"
    )
    has_boilerplate = F.lower(line).rlike("|".join(BOILERPLATE_PHRASES))
    is_unterminated = ~F.right(F.rtrim(line), F.lit(_LINE_SUFFIX_CHARS)).rlike(
        TERMINAL_PUNCTUATION_PATTERN
    )
    is_symbol_heavy = (
        F.regexp_count(line, F.lit(SYMBOL_PATTERN)) > rules.max_symbol_share * length
    )
    category = (
        F.when(~line.rlike(WORD_PATTERN), "blank")
        .when(is_menu | is_label, "navigation")
        .when((length <= rules.max_boilerplate_chars) & has_boilerplate, "boilerplate")
        .when(is_unterminated | is_symbol_heavy, "punctuation")
        .otherwise("good")
    )
    return F.struct(line.alias("text"), category.alias("verdict"))


def _quality_metrics(rules: QualityRules) -> Column:
    def filter_lines(*categories: str) -> Column:
        return F.filter("lines", lambda line: line["verdict"].isin(*categories))["text"]

    def count_chars(texts: Column) -> Column:
        return F.length(F.array_join(texts, ""))

    drop_reasons = ("navigation", "boilerplate", "punctuation")
    nonblank = filter_lines("good", *drop_reasons)
    dropped = filter_lines(*drop_reasons)
    counts = {
        "n_words": F.size("words"),
        "word_chars": count_chars(F.col("words")),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size(nonblank) - F.size(F.array_distinct(nonblank)),
        "n_repeat_words": _count_repeated_ngram_words(
            F.col("words"), rules.repeat_window
        ),
        **{
            f"n_{reason}_lines": F.size(filter_lines(reason)) for reason in drop_reasons
        },
        "n_lost_words": F.size(split_words(F.array_join(dropped, " "))),
    }
    return F.struct(
        *(count.cast("long").alias(name) for name, count in counts.items()),
        F.zeroifnull(F.try_divide(count_chars(dropped), count_chars(nonblank))).alias(
            "lost_share"
        ),
        F.array_join(filter_lines("good", "blank"), "\n").alias("clean_text"),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _count_repeated_ngram_words(words: Column, n: int) -> Column:
    """Count the words covered by an n-gram that occurs more than once."""
    starts = F.sequence(F.lit(1), F.size(words) - n + 1)

    def ngram_at(start: Column) -> Column:
        return F.slice(words, start, n)

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_text = F.get(ordered, i - 1)["text"]
            next_text = F.get(ordered, i + 1)["text"]
            return ngram["text"].eqNullSafe(prev_text) | ngram["text"].eqNullSafe(
                next_text
            )

        return F.sort_array(F.filter(ordered, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        gaps = F.transform(
            dup_starts, lambda start, i: F.get(dup_starts, i + 1) - start
        )
        return F.aggregate(
            gaps, F.lit(0), lambda total, gap: total + F.least(gap, F.lit(n))
        )

    # Most texts have no repeated n-gram; checking that all hashes are distinct avoids the sort.
    hashes = F.transform(starts, lambda start: F.xxhash64(ngram_at(start)))
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", ngram_at(start)).alias("text"), start.alias("start")
        ),
    )
    return (
        F.when(F.size(words) <= n, 0)
        .when(F.size(F.array_distinct(hashes)) == F.size(words) - n + 1, 0)
        .otherwise(
            _evaluate_once(
                _evaluate_once(F.sort_array(ngrams), find_duplicate_starts),
                count_covered_words,
            )
        )
    )

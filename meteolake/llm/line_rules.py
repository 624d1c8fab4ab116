"""Line-level text cleaning: remove non-prose lines and reject documents that lose too much text.

Uses only built-in, row-wise Spark expressions, so it needs no shuffle or Python UDFs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.frames import WORD_PATTERN, sanitize_text, with_struct_fields

RULES = ("navigation", "boilerplate", "punctuation")

# Link and button labels, matched against the whole line.
NAVIGATION_PHRASES = (
    "back to top",
    "click here",
    "contact us",
    "home",
    "(?:log|sign) ?(?:in|out|up)",
    "menu",
    "(?:next|previous)(?: page| post)?",
    "(?:read|load|show) more",
    "share this",
    "skip to (?:main )?content",
)

# Phrases that mark a short line as boilerplate.
BOILERPLATE_PHRASES = (
    "(?:accept(?: all)?|uses?) cookies",
    "all rights reserved",
    "(?:cookie|privacy) policy",
    r"(?:copyright|©) (?:\(c\) |© )?\d{4}",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "released under .{1,40} licen[cs]e",
    "subscribe to our",
    "terms of (?:service|use)",
)

_NAVIGATION_PATTERN = rf"(?i)^\PL*+(?:{'|'.join(NAVIGATION_PHRASES)})\PL*$"
_BOILERPLATE_PATTERN = rf"(?i)(?:^|\W)(?:{'|'.join(BOILERPLATE_PHRASES)})"
_MENU_SEPARATORS = "|»›>·•"
_SENTENCE_END_PATTERN = "[.!?…。！？؟।]"
_NOISE_SYMBOLS = r"#*$%&|<>{}\\^~"
_SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds for the cleaning rules. Ratios are expressed as integer percentages."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_loss_percent: int = 30
    max_stray_percent: int = 10
    menu_item_words: int = 3
    notice_chars: int = 200


def clean_lines(
    documents: DataFrame,
    limits: RuleThresholds = RuleThresholds(),
    text_column: str = "text",
) -> DataFrame:
    """Add each document's cleaned text, quality metrics and ``kept`` flag.

    A removed line is attributed to the first rule it fails. Blank lines are preserved.

    - ``navigation``: a standalone link such as "Read more", or a menu of short items between separators.
    - ``boilerplate``: a short line containing a legal, cookie or similar notice.
    - ``punctuation``: a line with no sentence-ending punctuation, or with too many symbols and repeated marks.

    ``clean_text`` is the remaining text, ``removed_chars`` the total length of the removed lines, and
    ``<rule>_lines`` their count per rule. The other metrics describe the original text: ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words``
    (words covered by a repeated n-gram). ``base_failed`` flags texts with too few words or
    too much repetition. A document is kept unless it is flagged or too much of its text is removed.

    Null and empty texts have counts of 0 and are rejected. Texts are processed without truncation, in
    O(n log n) time. Rows are evaluated independently, so duplicate rows get identical results.
    """

    def build_summary(text: Column, words: Column, lines: Column) -> Column:
        failed_lines = F.filter(lines, lambda line: line["rule"].isNotNull())
        non_blank_lines = F.filter(lines["text"], lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": _count(text, _SYMBOL_PATTERN),
            "n_dup_lines": _let(
                lambda items: F.size(items) - F.size(F.array_distinct(items)),
                non_blank_lines,
            ),
            "n_repeat_words": _count_repeated_ngram_words(words, limits.repeat_window),
            "removed_chars": _total(
                F.transform(failed_lines["text"], lambda line: F.length(line))
            ),
            **{
                f"{rule}_lines": F.size(lines)
                - F.size(F.array_remove(lines["rule"], rule))
                for rule in RULES
            },
        }
        passed_lines = F.filter(lines, lambda line: line["rule"].isNull())
        clean_text = F.array_join(passed_lines["text"], "\n").alias("clean_text")
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            clean_text,
        )

    def analyse_text(text: Column) -> Column:
        lines = F.transform(
            F.split(text, "\n"),
            lambda line: F.struct(
                line.alias("text"), _first_failed_rule(line, limits).alias("rule")
            ),
        )
        return _let(
            build_summary,
            text,
            F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
            lines,
        )

    n_words = F.col("n_words")
    removed_chars = F.col("removed_chars")
    base_failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    exceeds_max_loss = 100 * removed_chars > limits.max_loss_percent * (
        removed_chars + F.length("clean_text")
    )
    with_metrics = with_struct_fields(
        documents, _let(analyse_text, sanitize_text(text_column))
    )
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~(base_failed | exceeds_max_loss)}
    )


def _first_failed_rule(line: Column, limits: RuleThresholds) -> Column:
    def is_menu(separator_count: Column) -> Column:
        return (separator_count >= 2) & (
            _count(line, WORD_PATTERN) - separator_count
            <= limits.menu_item_words * (separator_count + 1)
        )

    def is_noisy(noise_count: Column) -> Column:
        return (noise_count >= 3) & (
            100 * noise_count > limits.max_stray_percent * F.length(line).cast("long")
        )

    def evaluate_rules(has_symbols: Column) -> Column:
        separator_count = F.when(
            has_symbols, _count(line, rf"\s[{_MENU_SEPARATORS}](?=\s|$)")
        ).otherwise(0)
        noise_count = F.when(
            has_symbols, _count(line, f"[{_NOISE_SYMBOLS}]|[!?](?=[!?])")
        ).otherwise(0)
        return (
            F.when(~line.rlike(WORD_PATTERN), None)
            .when(
                line.rlike(_NAVIGATION_PATTERN) | _let(is_menu, separator_count),
                "navigation",
            )
            .when(
                (F.length(line) <= limits.notice_chars)
                & line.rlike(_BOILERPLATE_PATTERN),
                "boilerplate",
            )
            .when(
                ~line.rlike(_SENTENCE_END_PATTERN) | _let(is_noisy, noise_count),
                "punctuation",
            )
        )

    # Few lines contain any of these symbols, so a single regex pre-check is cheaper than counting each kind.
    return _let(evaluate_rules, line.rlike(f"[{_MENU_SEPARATORS}{_NOISE_SYMBOLS}!?]"))


def _count_repeated_ngram_words(words: Column, width: int) -> Column:
    """Count the words covered by repeated n-grams of ``width`` words, comparing n-grams by 64-bit hash."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                F.get(sorted_ngrams, i - 1)["hash"], F.get(sorted_ngrams, i + 1)["hash"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return _total(
            F.transform(
                starts,
                lambda start, i: F.least(F.lit(width), F.get(starts, i + 1) - start),
            )
        )

    def count_repeated_words(ngram_hashes: Column) -> Column:
        ngrams = F.transform(
            ngram_hashes,
            lambda ngram_hash, start: F.struct(
                ngram_hash.alias("hash"), start.alias("start")
            ),
        )
        all_distinct = F.size(F.array_distinct(ngram_hashes)) == F.size(ngram_hashes)
        return F.when(all_distinct, 0).otherwise(
            _let(count_covered_words, _let(find_duplicate_starts, F.sort_array(ngrams)))
        )

    def hash_ngram(first_word: Column, start: Column) -> Column:
        return F.xxhash64(
            first_word, *(F.get(words, start + offset) for offset in range(1, width))
        )

    ngram_hashes = F.transform(F.slice(words, 1, F.size(words) - width + 1), hash_ngram)
    return F.when(
        F.size(words) > width, _let(count_repeated_words, ngram_hashes)
    ).otherwise(0)


def _let(body: Callable[..., Column], *values: Column) -> Column:
    """Return ``body(*values)``, evaluating each value once rather than once per element when used inside a lambda."""
    names = [f"value{i}" for i in range(len(values))]
    bindings = F.struct(*(value.alias(name) for value, name in zip(values, names)))
    return F.transform(
        F.array(bindings), lambda row: body(*(row[name] for name in names))
    )[0]


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)

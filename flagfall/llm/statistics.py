"""Document-level statistics for quality rules, computed with native Spark expressions only."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.llm.text import WORD_PATTERN, let, null_to_empty

REPEAT_WINDOW = 8

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maps each ratio to its (numerator, denominator) counts.
_RATIOS = {
    "mean_word_chars": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
}

FEATURES = (*_RATIOS, "n_words")


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add or replace the columns in `COUNTS` and `FEATURES`, computed over the full `text`.

    Words are delimited by ASCII whitespace. `word_chars` counts their code points, and `n_symbols` the characters
    `#*$%&|<>`. `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts words in
    any eight-word window that occurs twice or more, including its first occurrence. All statistics of a null, empty
    or blank text are 0.
    """
    text = null_to_empty("text")
    parts = F.struct(
        # Splitting on a single character needs no regular expression, and is the cheapest way to tokenize.
        F.array_remove(
            F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), ""
        ).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        # Most characters are in none of the counted classes, so strip them once before the per-class passes.
        F.regexp_replace(text, "[a-z ]+", "").alias("unusual"),
    )
    # As generator output, the statistics are computed once, however many downstream filters reference them.
    stats = F.inline(F.array(let(let(parts, _counts_struct), _with_ratios)))
    return docs.drop(*COUNTS, *_RATIOS).select("*", stats)


def _counts_struct(parts: Column) -> Column:
    words = parts["words"]
    lines = parts["lines"]
    stripped_text = parts["unusual"]
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_repeat_words": let(_window_hashes(words), _count_repeated_words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_symbols": _count_chars(stripped_text, "#*$%&|<>"),
        "n_capitals": _count_chars(stripped_text, r"\p{Lu}"),
        "n_digits": _count_chars(stripped_text, r"\p{N}"),
        "n_punctuation": _count_chars(stripped_text, r"\p{P}\p{S}"),
        "n_stops": _count_chars(stripped_text, ".!?"),
    }
    return F.struct(*(value.cast("long").alias(name) for name, value in counts.items()))


def _with_ratios(counts: Column) -> Column:
    fields = {name: counts[name] for name in COUNTS}
    fields |= {
        name: counts[numer] / F.greatest(counts[denom], F.lit(1))
        for name, (numer, denom) in _RATIOS.items()
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _count_chars(text: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def _window_hashes(words: Column) -> Column:
    """Compute a 64-bit hash of every sliding window by doubling the window size: 1, 2, 4, then 8 words."""

    def double_window(hashes: Column, span: int) -> Column:
        def hash_pairs(parts: Column) -> Column:
            n = F.greatest(F.size(parts) - span, F.lit(0))
            return F.zip_with(
                F.slice(parts, 1, n),
                F.slice(parts, 1 + span, n),
                lambda a, b: F.xxhash64(a, b),
            )

        return let(hashes, hash_pairs)

    return reduce(
        double_window, (1, 2, 4), F.transform(words, lambda word: F.xxhash64(word))
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows. Sorting makes duplicates adjacent, in O(n log n) per row."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                F.get(sorted_windows, i - 1)["hash"],
                F.get(sorted_windows, i + 1)["hash"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    indexed = F.transform(
        windows, lambda window, i: F.struct(window.alias("hash"), i.alias("start"))
    )
    has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_duplicates,
        let(let(F.sort_array(indexed), find_duplicate_starts), count_covered_words),
    ).otherwise(0)

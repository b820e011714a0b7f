"""Detect low-quality text by comparing its character and common-word distributions with language profiles.

Evaluation uses only row-level column expressions, so it needs no shuffle or Python worker.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_min,
    array_remove,
    arrays_zip,
    asc,
    coalesce,
    col,
    concat,
    desc,
    explode,
    format_string,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    log2,
    map_from_arrays,
    octet_length,
    percentile,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from farebox.functions.basics import optimizer_barrier, array_literal, bind_once
from farebox.llm.columns import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    null_to_empty,
    unique_column_name,
    with_struct_fields,
    words,
)
from farebox.operators.ordering import get_top_rows_per_group
from farebox.session import write_and_reread

MAX_LANGUAGES = 250
# Maximum length of a common word, i.e. one of a language's most frequent alphabetic words.
COMMON_WORD_CHARS = 6
REPEAT_WINDOW = 5
SYMBOL_PATTERN = "[#*$%&|<>]"

# Uppercase, numeric and punctuation classes. The other three are whitespace, lowercase or caseless letters, and
# symbols (everything else).
_CHAR_CLASS_PATTERNS = (
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    r"""[.,;:'"()?\-\p{Pi}\p{Pf}\p{Pd}。、，]""",
)
_LOWER_OR_CASELESS_PATTERN = r"[a-z]+|[\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_N_CLASSES = len(_CHAR_CLASS_PATTERNS) + 3
_SMALL_LETTERS = 1

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
VERDICT_COLUMNS = ("reference_lang", "char_distance", "word_distance", "kept")


@dataclass(frozen=True)
class LanguageProfile:
    """A language's distributions over character classes and over common ``words``, with other words in a last bin."""

    lang: str | None
    class_shares: list[float]
    words: list[str]
    word_shares: list[float]

    shared: bool = True
    """Whether texts labelled with another language may match this profile."""


@dataclass(frozen=True)
class QualityThresholds:
    """Quality limits. ``distance`` bounds the Euclidean norm of a text's two Jensen-Shannon distances.

    Short texts have noisy histograms, so the bound only applies to texts with at least ``min_words_to_compare``
    words, and the squared bound is increased by ``noise`` divided by the word count.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    distance: float = 0.22
    noise: float = 5.0
    min_words_to_compare: int = 20


class _IntermediateColumns:
    """Temporary columns evaluated once per row. Spark would otherwise inline some into higher-order functions."""

    def __init__(self, rows: DataFrame):
        self.rows, self.names = rows, []

    def hold(self, expr: Column) -> Column:
        self.names.append(unique_column_name(self.rows, f"step{len(self.names)}"))
        self.rows = self.rows.withColumn(self.names[-1], optimizer_barrier(expr))
        return col(self.names[-1])


def fit_language_profiles(
    documents: DataFrame, common_words: int = 16, min_shared_docs: int = 5
) -> list[LanguageProfile]:
    """Fit a profile for each ``lang`` whose typical text is mostly lowercase or caseless, whatever its sample size.

    A profile fitted on at least ``min_shared_docs`` documents may also match texts with other labels. Texts with a
    null ``lang`` may be in any language, so their profile has no common words and only applies to texts that have
    no profile of their own.

    All documents containing a word are used, in a single pass. Character class proportions are medians across
    documents, which makes them robust to low-quality text. Word frequencies are pooled, with ties broken by code
    point order. Empty input returns no profiles.
    """
    intermediates = _IntermediateColumns(
        documents.select("lang", "text").where(col("text").rlike(WORD_PATTERN))
    )
    class_counts = intermediates.hold(_count_char_classes(intermediates)[0])

    def encode_share(count: Column, class_index: Column) -> Column:
        """Encode a class share as a token to count with the words: a space, the class index and the per mille value."""
        return format_string(
            " %d%d",
            class_index,
            F.round(1000.0 * count / _array_sum(class_counts)).cast("int"),
        )

    share_tokens = intermediates.hold(transform(class_counts, encode_share))
    tokens_df = intermediates.rows.select(
        "lang", explode(concat(words("text"), share_tokens)).alias("word")
    )
    short_word = when(length("word") <= COMMON_WORD_CHARS, col("word")).alias("word")
    word_counts_df = write_and_reread(
        tokens_df.groupBy("lang", short_word).count(), "word_counts"
    )

    word = col("word")
    is_share = col("word").startswith(" ")
    class_shares = (
        when(word.startswith(f" {i}"), word.substr(3, 4).try_cast("int"))
        for i in range(_N_CLASSES)
    )
    lang_stats = word_counts_df.groupBy("lang").agg(
        array(*(percentile(share, 0.5, col("count")) for share in class_shares)),
        F.sum(when(is_share, col("count"))) / _N_CLASSES,
        F.sum(when(is_share, 0).otherwise(col("count"))),
    )
    if len(lang_stats := lang_stats.take(MAX_LANGUAGES + 1)) > MAX_LANGUAGES:
        raise ValueError(
            f"References can be learnt for up to {MAX_LANGUAGES} languages."
        )
    candidates_df = word_counts_df.where(
        isnotnull("lang") & word.rlike(r"\A[\p{L}\p{M}]+\z")
    )
    top_words = get_top_rows_per_group(
        candidates_df, ["lang"], [desc("count"), asc("word")], common_words
    ).collect()

    profiles = []
    for lang, medians, n_docs, n_words in sorted(
        lang_stats, key=lambda row: (row.lang is None, row.lang)
    ):
        if _normalize(medians)[_SMALL_LETTERS] > 0.5:
            word_counts = dict(
                sorted(
                    (row.word, row["count"]) for row in top_words if row.lang == lang
                )
            )
            word_shares = _normalize(
                [*word_counts.values(), n_words - sum(word_counts.values())]
            )
            is_shared = lang is not None and n_docs >= min_shared_docs
            profiles.append(
                LanguageProfile(
                    lang, _normalize(medians), list(word_counts), word_shares, is_shared
                )
            )
    return profiles


def evaluate_quality(
    documents: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add ``METRIC_COLUMNS`` and ``VERDICT_COLUMNS``, computed from the full ``text`` and, if present, ``lang``.

    ``word_chars`` counts characters in words, ``n_symbols`` characters matching ``SYMBOL_PATTERN``, ``n_dup_lines``
    lines that contain a word and duplicate an earlier line, and ``n_repeat_words`` words in repeated 5-grams.
    ``base_failed`` flags too few words or too much repetition. A text is ``kept`` if it passes those base rules and
    is within the distance threshold of its own language's profile or, since labels can be wrong, the nearest shared
    profile. ``reference_lang`` and the two distances (base 2, from 0 to 1) refer to that profile; ties go to the
    language that sorts first.

    Null text is treated as empty. Without words or profiles, the distances are null and only the base rules apply.
    Rows are evaluated independently, so duplicates are preserved and empty input gives empty output.
    """
    intermediates = _IntermediateColumns(documents)
    # Each intermediate column copies the row, so consume the text and its tokens in as few steps as possible.
    lines = F.filter(
        split(null_to_empty("text"), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    n_dup_lines = intermediates.hold(
        bind_once(lines, lambda arr: size(arr) - size(array_distinct(arr)))
    )
    class_counts, n_symbols = _count_char_classes(intermediates)
    vocabulary = sorted({word for profile in profiles for word in profile.words})
    tokens = intermediates.hold(words("text"))
    n_words = intermediates.hold(size(tokens).cast("long"))
    common_tokens = intermediates.hold(
        F.filter(tokens, lambda word: word.isin(vocabulary))
    )
    n_repeated = intermediates.hold(
        _count_repeated_words(intermediates, intermediates.hold(_window_hashes(tokens)))
    )
    max_squared_distance = thresholds.distance**2 + try_divide(
        lit(thresholds.noise), n_words
    )
    nearest = intermediates.hold(
        _nearest_profile(
            intermediates,
            n_words,
            common_tokens,
            class_counts,
            profiles,
            max_squared_distance,
        )
    )

    base_failed = (n_words < thresholds.min_words) | (
        100 * n_repeated > thresholds.max_repeat_percent * n_words
    )
    exceeds_distance = (n_words >= thresholds.min_words_to_compare) & (
        nearest["squares"] > max_squared_distance
    )
    counts = (
        n_words,
        sum(class_counts[i] for i in range(1, _N_CLASSES)),
        n_symbols,
        n_dup_lines,
        n_repeated,
    )
    values = (
        *(count.cast("long") for count in counts),
        base_failed,
        *(nearest[name] for name in ("lang", "char_distance", "word_distance")),
        ~base_failed & ~coalesce(exceeds_distance, lit(False)),
    )
    record = struct(
        *(
            value.alias(name)
            for name, value in zip(
                METRIC_COLUMNS + VERDICT_COLUMNS, values, strict=True
            )
        )
    )
    return with_struct_fields(
        intermediates.rows, record, METRIC_COLUMNS + VERDICT_COLUMNS
    ).drop(*intermediates.names)


def jensen_shannon_distance(counts: Column, probabilities: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between a nonzero histogram and a distribution over the same bins."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    def divergence(total: Column) -> Column:
        return (
            _array_sum(
                zip_with(
                    counts,
                    probabilities,
                    lambda n, q: kl_term(n / total, q) + kl_term(q, n / total),
                )
            )
            / 2
        )

    return sqrt(greatest(bind_once(_array_sum(counts), divergence), lit(0.0)))


def _count_char_classes(intermediates: _IntermediateColumns) -> tuple[Column, Column]:
    """Return the character count per class, whitespace first, and the count matching ``SYMBOL_PATTERN``.

    Spaces and lowercase or caseless letters are removed first, so the other patterns only scan a short remainder.
    """
    text = null_to_empty("text")
    without_spaces = intermediates.hold(replace(text, lit(" ")))
    remainder = intermediates.hold(
        regexp_replace(without_spaces, _LOWER_OR_CASELESS_PATTERN, "")
    )

    def count_chars(pattern: str) -> Column:
        return length(remainder) - length(regexp_replace(remainder, f"{pattern}+", ""))

    n_spaces = octet_length(text) - octet_length(without_spaces)
    count_exprs = (
        n_spaces,
        length(without_spaces),
        length(remainder),
        *map(count_chars, (SYMBOL_PATTERN, WHITESPACE_PATTERN, *_CHAR_CLASS_PATTERNS)),
    )
    counts = intermediates.hold(array(*count_exprs))
    n_spaces, n_non_space, n_remaining, n_symbols, n_other_whitespace, *class_counts = (
        counts[i] for i in range(len(count_exprs))
    )
    return (
        array(
            n_spaces + n_other_whitespace,
            n_non_space - n_remaining,
            *class_counts,
            n_remaining - sum(class_counts, n_other_whitespace),
        ),
        n_symbols,
    )


def _window_hashes(tokens: Column) -> Column:
    n_windows = greatest(size(tokens) - (REPEAT_WINDOW - 1), lit(0))
    windows = arrays_zip(
        *(F.slice(tokens, offset + 1, n_windows) for offset in range(REPEAT_WINDOW))
    )
    return transform(windows, lambda window: xxhash64(window))


def _count_repeated_words(
    intermediates: _IntermediateColumns, hashes: Column
) -> Column:
    """Count words in repeated windows, compared by 64-bit hash. Hashes are only sorted if there is a duplicate."""
    windows = arrays_zip(
        hashes.alias("hash"), sequence(lit(1), size(hashes)).alias("start")
    )
    sorted_windows = intermediates.hold(
        when(size(array_distinct(hashes)) < size(hashes), sort_array(windows))
    )

    def is_duplicate(window: Column, i: Column) -> Column:
        return (get(sorted_windows, i - 1)["hash"] == window["hash"]) | (
            get(sorted_windows, i + 1)["hash"] == window["hash"]
        )

    starts = intermediates.hold(
        sort_array(F.filter(sorted_windows, is_duplicate)["start"])
    )
    non_overlapping_lengths = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW))
    )
    return coalesce(_array_sum(non_overlapping_lengths), lit(0)).cast("long")


def _nearest_profile(
    intermediates: _IntermediateColumns,
    n_words: Column,
    common_tokens: Column,
    class_counts: Column,
    profiles: Sequence[LanguageProfile],
    max_squared_distance: Column,
) -> Column:
    """Return the score for the text's own profile if within ``max_squared_distance``, else the nearest eligible one."""
    distinct_words = intermediates.hold(array_distinct(common_tokens))
    word_counts = transform(
        distinct_words,
        lambda word: size(common_tokens) - size(array_remove(common_tokens, word)),
    )
    histogram = intermediates.hold(map_from_arrays(distinct_words, word_counts))

    def build_score(
        profile: Column, char_distance: Column, word_distance: Column
    ) -> Column:
        squared_distance = (
            char_distance * char_distance + word_distance * word_distance
        ).alias("squares")
        distances = char_distance.alias("char_distance"), word_distance.alias(
            "word_distance"
        )
        return struct(squared_distance, profile["lang"].alias("lang"), *distances)

    def score_profile(profile: Column) -> Column:
        common_counts = transform(
            profile["words"],
            lambda word: coalesce(try_element_at(histogram, word), lit(0)),
        )
        bin_counts = bind_once(
            common_counts,
            lambda counts: array_append(
                counts, (n_words - _array_sum(counts)).cast("int")
            ),
        )
        word_distance = bind_once(
            bin_counts,
            lambda counts: jensen_shannon_distance(counts, profile["word_shares"]),
        )
        distances = array(
            jensen_shannon_distance(class_counts, profile["class_shares"]),
            word_distance,
        )
        return bind_once(distances, lambda pair: build_score(profile, pair[0], pair[1]))

    profile_schema = "lang:string,class_shares:array<double>,words:array<string>,word_shares:array<double>,shared:boolean"
    profile_array = array_literal(
        [asdict(profile) for profile in profiles], f"struct<{profile_schema}>"
    )
    label = (
        col("lang")
        if "lang" in intermediates.rows.columns
        else lit(None).cast("string")
    )
    label = when(label.isin([profile.lang for profile in profiles]), label)
    same_lang = F.filter(
        profile_array, lambda profile: profile["lang"].eqNullSafe(label)
    )
    same_lang = intermediates.hold(
        when(n_words > 0, transform(same_lang, score_profile))
    )
    other_langs = transform(
        F.filter(
            profile_array,
            lambda profile: profile["shared"] & ~profile["lang"].eqNullSafe(label),
        ),
        score_profile,
    )
    return when(
        get(same_lang, 0)["squares"] <= max_squared_distance, same_lang[0]
    ).when(n_words > 0, array_min(concat(same_lang, other_langs)))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _normalize(values: Sequence[float]) -> list[float]:
    return [value / (sum(values) or 1) for value in values]

"""Fill-in-the-middle (FIM) transform: move the middle of a text to the end so a causal model learns infilling.

Each text is split at two points, and the parts are prefixed with sentinels and reordered (Bavarian et al.,
"Efficient Training of Language Models to Fill in the Middle", 2022). The ``regex`` library captures every repetition
of a group, so a single match of ``(unit)*`` gives the unit count and each unit's end offset. The Python UDF returns
only the count and split offsets; Spark does the slicing, concatenation and inversion.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import permutations, product

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    left,
    lit,
    make_valid_utf8,
    substr,
    substring_index,
    when,
)

from farebox.functions.basics import ColumnOrName, any_of, column
from farebox.llm.columns import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    seeded_hashes,
    null_to_empty,
    unique_column_name,
)

PLAIN, PSM, SPM = "plain", "psm", "spm"

# Texts are split at unit boundaries. A unit must be non-empty and have no capturing groups; its matches must cover any text.
WORD_UNIT_PATTERN = f"{WHITESPACE_PATTERN}*{WORD_PATTERN}|{WHITESPACE_PATTERN}+"
LINE_UNIT_PATTERN = r"[^\n]*\n|[^\n]+"
CHAR_UNIT_PATTERN = r"(?s:.)"

_SPLIT_FIELDS = ("n_units", "prefix_end", "middle_end")
# ``regex`` stores backtracking state for every repetition and fails once it reaches 1 GB. An atomic group around
# this many repetitions discards their backtracking state but keeps their captures.
_UNITS_PER_CHUNK = 1000


@dataclass(frozen=True)
class Sentinels:
    """The tokens that precede each part. To parse unambiguously, none may contain or overlap another, or self-overlap."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        tokens = astuple(self)
        is_nested = any(a in b for a, b in permutations(tokens, 2))
        if is_nested or any(
            b.startswith(a[i:])
            for a, b in product(tokens, tokens)
            for i in range(1, len(a))
        ):
            raise ValueError(
                f"The sentinels {tokens} can't be told apart in every text."
            )


def apply_fim(
    documents: DataFrame,
    percent: int = 50,
    spm_percent: int = 50,
    unit: str = WORD_UNIT_PATTERN,
    sentinels: Sentinels = Sentinels(),
    seed: int = 42,
) -> DataFrame:
    """Apply FIM to ``text``, adding ``n_units``, ``form``, ``output``, ``prefix_chars`` and ``middle_chars``.

    About ``percent`` percent of documents are split at two points sampled uniformly from 0 to ``n_units``. Of these,
    ``spm_percent`` percent use suffix-prefix-middle order (``spm``) and the others prefix-suffix-middle (``psm``).
    The remaining documents are ``plain``: the output equals the text and both lengths are null. Equal split points
    give an empty middle.

    Null text is treated as empty. Empty texts and texts containing a sentinel stay plain. Invalid UTF-8 becomes
    U+FFFD. Texts of any length are matched in full, using about 100 bytes of memory per unit. Sampling is
    deterministic in ``seed`` and the nullable ``doc_id``; duplicate rows are preserved and split identically. Empty
    input gives empty output, and no shuffle is needed.
    """
    if not (0 <= percent <= 100 and 0 <= spm_percent <= 100):
        raise ValueError(
            "The shares of rearranged texts must be from 0 to 100 percent."
        )
    text = make_valid_utf8(null_to_empty("text"))
    split_hash_a, split_hash_b, sample_hash, order_hash = seeded_hashes(
        seed, "doc_id", 4
    )
    splits_col = unique_column_name(documents, "cuts")
    n_units, prefix_end, middle_end = (col(splits_col)[name] for name in _SPLIT_FIELDS)

    has_sentinel = any_of(text.contains(token) for token in astuple(sentinels))
    is_plain = (sample_hash % 100 >= percent) | (text == "") | has_sentinel
    is_spm = order_hash % 100 < spm_percent
    prefix = lit(sentinels.prefix), left(text, prefix_end)
    middle = lit(sentinels.middle), substr(
        text, prefix_end + 1, middle_end - prefix_end
    )
    suffix = lit(sentinels.suffix), substr(text, middle_end + 1)
    fim_text = when(is_spm, concat(*suffix, *prefix, *middle)).otherwise(
        concat(*prefix, *suffix, *middle)
    )
    new_columns = {
        "n_units": n_units.cast("long"),
        "form": when(is_plain, PLAIN).when(is_spm, SPM).otherwise(PSM),
        "prefix_chars": when(~is_plain, prefix_end).cast("long"),
        "middle_chars": when(~is_plain, middle_end - prefix_end).cast("long"),
        "output": when(is_plain, text).otherwise(fim_text),
    }
    return (
        documents.withColumn(splits_col, _cuts(unit, text, split_hash_a, split_hash_b))
        .withColumns(new_columns)
        .drop(splits_col)
    )


def invert_fim(
    output: ColumnOrName = "output",
    form: ColumnOrName = "form",
    sentinels: Sentinels = Sentinels(),
) -> Column:
    """Reconstruct the original text from the ``output`` and ``form`` columns of ``apply_fim``."""

    def extract_between(start_token: str, end_token: str) -> Column:
        return substring_index(substring_index(output, end_token, 1), start_token, -1)

    prefix, suffix, middle = astuple(sentinels)
    middle_text = substring_index(output, middle, -1)
    return (
        when(
            column(form) == PSM,
            concat(
                extract_between(prefix, suffix),
                middle_text,
                extract_between(suffix, middle),
            ),
        )
        .when(
            column(form) == SPM,
            concat(
                extract_between(prefix, middle),
                middle_text,
                extract_between(suffix, prefix),
            ),
        )
        .otherwise(column(output))
    )


def _cuts(
    unit: str, text: Column, split_hash_a: Column, split_hash_b: Column
) -> Column:
    """Return a struct of the text's unit count and the character offsets of its two split points, in order."""
    units_pattern = regex.compile(f"(?>({unit}){{1,{_UNITS_PER_CHUNK}}})*")
    if units_pattern.groups != 1 or regex.fullmatch(unit, ""):
        raise ValueError("A unit must not be empty, nor capture groups of its own.")

    def find_splits(text: str, *hashes: int) -> tuple[int, int, int]:
        match = units_pattern.fullmatch(text)
        if not match:
            raise ValueError(f"The unit {unit!r} doesn't cover every text.")
        boundaries = [0, *match.ends(1)]
        return len(boundaries) - 1, *sorted(
            boundaries[hash_value % len(boundaries)] for hash_value in hashes
        )

    def process_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, hashes_a, hashes_b in batches:
            splits = map(
                find_splits,
                (text.as_py() for text in texts),
                hashes_a.to_pylist(),
                hashes_b.to_pylist(),
            )
            yield pa.array(
                list(splits), pa.struct([(name, pa.int32()) for name in _SPLIT_FIELDS])
            )

    return arrow_udf(
        process_batches, ", ".join(f"{name} int" for name in _SPLIT_FIELDS)
    )(text, split_hash_a, split_hash_b)

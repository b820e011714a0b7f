"""Count tokens for full texts and all their prefixes, so that each text is tokenized only once."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    get,
    least,
    left,
    lit,
    size,
    transform,
    when,
)

from farebox.functions.basics import ColumnOrName, column
from farebox.llm.arrays import decode_texts
from farebox.llm.columns import make_text_udf, with_struct_fields
from farebox.llm.prefix_bpe import PrefixTokenCounter

_SLICE_BYTES = 2 << 20


def count_tokens(
    documents_df: DataFrame,
    tokenizer_path: str,
    budgets: Sequence[int] = (),
    keep_table: bool = False,
) -> DataFrame:
    """Add ``n_tokens`` (the token count of ``text``) and ``fit_chars`` (the longest prefix length within each budget).

    Both come from a lookup table of exact token counts for every prefix. ``keep_table`` stores it as
    ``prefix_tokens``, which ``tokens_in_prefix`` and ``truncate_to_budget`` can query without the tokenizer.

    ``tokenizer_path`` is a local byte-level BPE file for the ``tokenizers`` library, and the counts match that
    library's: no BOS or EOS token is added, and a special token in the text counts as one token. Null text is
    treated as empty. Rows are processed independently with no shuffle, so duplicates are preserved and empty input
    gives empty output. A single word of many thousands of letters is counted exactly but slowly (about 30 s per MB).
    """
    if min(budgets, default=0) < 0:
        raise ValueError("A token budget can't be negative.")
    counter = PrefixTokenCounter(tokenizer_path)

    def count_batch(texts: pa.Array) -> list[dict]:
        return [
            {
                "n_tokens": int(prefix_counts[-1]),
                "fit_chars": [
                    len(prefix_counts)
                    - 1
                    - int(np.argmax(prefix_counts[::-1] <= budget))
                    for budget in budgets
                ],
                "prefix_tokens": prefix_counts if keep_table else None,
            }
            for prefix_counts in counter.tables(decode_texts(texts))
        ]

    count_udf = make_text_udf(
        count_batch,
        "n_tokens long, fit_chars array<int>, prefix_tokens array<int>",
        _SLICE_BYTES,
    )
    return with_struct_fields(
        documents_df,
        count_udf("text"),
        ["n_tokens", "fit_chars", *["prefix_tokens"] * keep_table],
    )


def tokens_in_prefix(
    n_chars: Column | int, prefix_counts: ColumnOrName = "prefix_tokens"
) -> Column:
    """Return the token count of the first ``n_chars`` characters, or of the whole text if it is shorter."""
    return get(prefix_counts, least(lit(n_chars), size(prefix_counts) - 1))


def truncate_to_budget(
    budget: Column | int,
    text: ColumnOrName = "text",
    prefix_counts: ColumnOrName = "prefix_tokens",
) -> Column:
    """Return the longest prefix of ``text`` that encodes to at most ``budget`` tokens."""
    valid_lengths = transform(
        column(prefix_counts),
        lambda n_tokens, n_chars: when(n_tokens <= budget, n_chars),
    )
    return left(text, array_max(valid_lengths))

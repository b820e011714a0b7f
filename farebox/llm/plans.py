"""Predefined pipelines that run the text operators on a dataset directory with our production settings.

Every public function takes ``(spark, data_dir)`` and returns one row per row of its input table. Where a result,
or a subset of its columns, can be expressed in SQL, the constant below the function holds the equivalent DuckDB
query, and the tests compare the two.
"""

import os
from datetime import UTC, datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from farebox.llm import warc
from farebox.llm.columns import WHITESPACE_PATTERN, WORD_PATTERN, in_fold, null_to_empty
from farebox.llm.decontamination import find_contamination
from farebox.llm.fill_in_middle import WORD_UNIT_PATTERN, apply_fim, invert_fim
from farebox.llm.html_extraction import extract_text, train_extractor
from farebox.llm.importance import (
    HashedNgrams,
    fit_importance,
    resample,
    add_importance_weights,
)
from farebox.llm.jaccard_join import SimilarityConfig, cluster_documents
from farebox.llm.language_id import identify_languages, train_language_model
from farebox.llm.lm_scoring import read_vocabulary, score_texts, train_subword_model
from farebox.llm.mixing import mix_sources
from farebox.llm.quality_rules import (
    METRIC_COLUMNS,
    evaluate_quality,
    fit_language_profiles,
)
from farebox.llm.token_counts import count_tokens
from farebox.llm.token_files import read_token_files, write_token_files
from farebox.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rules_df
from farebox.session import new_scratch_dir
from farebox.sources.dataset import read

TOKEN_LIMIT = 512
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def _tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _words(text: str) -> str:
    return f"regexp_extract_all(coalesce({text}, ''), '{WORD_PATTERN}')"


def _ascii_lower_sql(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _crc32_sql(number: str) -> str:
    """Build SQL that computes the CRC-32 of a number's decimal string bit by bit, as DuckDB has no built-in."""
    bits = f"flatten([[(ascii(digit) >> k & 1)::BIGINT FOR k IN range(8)] FOR digit IN split({number}::VARCHAR, '')])"
    reducer = "lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384)"
    return f"xor(list_reduce({bits}, {reducer}, 4294967295), 4294967295)"


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, flag those over 512 tokens, and report how many characters fit."""
    tokenizer_path = _tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    return count_tokens(
        read(spark, data_dir, "documents"), tokenizer_path, [TOKEN_LIMIT]
    ).select(
        "doc_id",
        octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        col("fit_chars")[0].cast("long").alias("fit_chars"),
    )


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability. One third are ``held_out`` from training."""
    documents = read(spark, data_dir, "documents").withColumn(
        "held_out", in_fold("doc_id", 3, 1)
    )
    model = train_language_model(documents.where(~col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled from each document for a mix of 1.5 times the corpus size, capped at two epochs."""
    return mix_sources(
        read(spark, data_dir, "documents"), SOURCE_WEIGHTS, MIX_VOLUME, MAX_EPOCHS
    ).usage()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching rule and verdict. Pages that match no rule are allowed."""
    verdicts = apply_url_rules(
        read(spark, data_dir, "pages").select("page_id", "url"),
        create_rules_df(spark, URL_RULES),
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parts AS (
    SELECT row_number() OVER () AS n, page_id,
           {_ascii_lower_sql("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parts p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY n ORDER BY length(r.host || r.path) DESC) = 1
"""


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content and report its length in characters."""
    extracted = extract_text(read(spark, data_dir, "pages"), train_extractor())
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def warc_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read them back and return record metadata."""
    output_dir = new_scratch_dir(spark, "warc")
    warc.write_archives(
        warc.deduplicate(
            warc.build_response_records(
                read(spark, data_dir, "pages"), datetime.now(UTC)
            )
        ),
        output_dir,
    )
    resolved = warc.resolve_revisits(warc.read_archives(spark, output_dir))
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


WARC_REVISITS_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[5 * i + 1:5 * i + 5])::INT + 1]
                        FOR i IN range(32)], '') AS payload_digest,
       if(page_id = first, 'response', 'revisit') AS record_type, if(page_id = first, NULL, first) AS refers_to
FROM payloads
"""


def lattice_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under the subword and baseline models. One seventh are ``held_out``."""
    documents = read(spark, data_dir, "documents").select(
        "doc_id", "text", in_fold("doc_id", 7, 2).alias("held_out")
    )
    vocabulary = read_vocabulary(_tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
    model = train_subword_model(documents.where(~col("held_out")), vocabulary)
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    scored = score_texts(documents, model)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


WORD_BASELINE_SQL = rf"""
WITH texts AS (
    SELECT row_number() OVER () AS n, doc_id, coalesce({_crc32_sql("doc_id")} % 7 = 2, false) AS held_out,
           {_words(_ascii_lower_sql("text"))} || [' '] AS tokens
    FROM documents
), tokens AS MATERIALIZED (SELECT n, doc_id, held_out, unnest(tokens) AS token FROM texts),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, total AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (total + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), (SELECT coalesce(sum(c), 0)::BIGINT AS total, count(*) AS kinds FROM counts)
GROUP BY n, doc_id, held_out, total
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents ``contaminated`` with benchmark items, and count the matched items and leaked characters."""
    leaks_df = find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    leaked_chars = aggregate(
        "leaks",
        lit(0).cast("long"),
        lambda acc, leak: acc + leak["end"] - leak["start"],
    )
    return leaks_df.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size(array_distinct("leaks.item_id")).cast("long").alias("n_items"),
        leaked_chars.alias("leaked_chars"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, distances to the nearest corpus language profile, and ``kept`` flag."""
    documents = read(spark, data_dir, "documents")
    evaluated = evaluate_quality(documents, fit_language_profiles(documents))
    return evaluated.select(
        "doc_id",
        *METRIC_COLUMNS,
        "kept",
        "reference_lang",
        "char_distance",
        "word_distance",
    )


BASE_MEASURES_SQL = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS text, {_words("text")} AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '{WORD_PATTERN}')] AS lines
    FROM documents
), placed AS (SELECT n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT n, place, list(word) OVER (PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM placed QUALIFY len(five) = 5
), repeated AS (
    SELECT n, count(DISTINCT place + step) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY n, five) > 1), range(5) AS steps(step) GROUP BY n
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '{WHITESPACE_PATTERN}', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeated USING (n)
"""


def similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates into connected components, linking at 85% Jaccard similarity of four-word shingles."""
    return cluster_documents(
        read(spark, data_dir, "documents"), SimilarityConfig(width=4, percent=85)
    )


SIMILAR_GROUPS_SQL = f"""
WITH RECURSIVE placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM (SELECT doc_id, {_words(_ascii_lower_sql("text"))} AS words FROM documents)
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by similarity to the benchmark, and rank a 25% weighted sample of those with 20+ words."""
    documents = read(spark, data_dir, "documents")
    model = fit_importance(
        documents,
        read(spark, data_dir, "benchmark"),
        HashedNgrams(order=2, buckets=10_000),
    )
    weighted = add_importance_weights(documents.select("doc_id", "text"), model).drop(
        "text"
    )
    sampled = resample(weighted, percent=25, min_words=20, seed=7)
    return sampled.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def infill_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply word-level fill-in-the-middle to half of the documents, and hash each output and its restored text."""
    examples = apply_fim(
        read(spark, data_dir, "documents"),
        percent=50,
        spm_percent=80,
        unit=WORD_UNIT_PATTERN,
        seed=42,
    )
    return examples.select(
        *("doc_id", col("n_units").alias("n"), "form", "prefix_chars", "middle_chars"),
        sha2("output", 256).alias("output_sha256"),
        sha2(invert_fim(), 256).alias("restored_sha256"),
    )


INFILL_EXAMPLES_SQL = f"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '{WORD_UNIT_PATTERN}') AS units,
           [('0x' || sha256(concat('42:', doc_id))[8 * k + 1:8 * k + 8])::BIGINT FOR k IN range(4)] AS h
    FROM documents
), cut AS (
    SELECT *, len(units) AS n, least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           CASE WHEN text = '' OR regexp_matches(text, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
                WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
), parts AS (
    SELECT *, array_to_string([''] || units[:low], '') AS prefix,
           array_to_string([''] || units[low + 1:high], '') AS middle,
           array_to_string([''] || units[high + 1:], '') AS suffix
    FROM cut
)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                        ELSE text END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM parts
"""


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token ids to binary files, then read them back and return each document's offset, length and checksum."""
    output_dir = new_scratch_dir(spark, "tokens")
    tokenizer_path = _tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    write_token_files(
        read(spark, data_dir, "documents"), output_dir, tokenizer_path, end_id=0
    )
    stored = read_token_files(spark, output_dir, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )

"""Jobs that run each operator on a directory's ``documents``, ``labels`` and ``benchmark`` tables.

Jobs that can be expressed in plain SQL are followed by the equivalent DuckDB query.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.llm import word_bpe
from tallywatch.llm.contamination import mark_contaminated
from tallywatch.llm.corpus import read_corpus_table
from tallywatch.llm.host_rules import judge_by_host
from tallywatch.llm.licenses import scan_licenses
from tallywatch.llm.line_runs import remove_repeated_lines
from tallywatch.llm.near_duplicates import mark_near_duplicates
from tallywatch.llm.passages import remove_repeated_passages
from tallywatch.llm.quality_model import fit_quality_model
from tallywatch.llm.shuffles import run_in_batches
from tallywatch.llm.token_counts import count_tokens
from tallywatch.llm.token_files import read_token_files, write_token_files
from tallywatch.llm.vocabularies import tokenizer_path
from tallywatch.sources.folders import create_application_folder, frees_scratch

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate passages of 50 or more words from each document."""
    return remove_repeated_passages(_documents(spark, data_dir))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at a 0.85 similarity threshold and flag each canonical document."""
    return mark_near_duplicates(_documents(spark, data_dir), threshold=0.85).drop(
        "text"
    )


NEAR_DEDUP_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        generate_series(1, greatest(len(words) - 4, 1)),
        lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and line sequences of three or more words, keeping the first occurrence."""
    return remove_repeated_lines(_documents(spark, data_dir))


LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), contents AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content,
           len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS n_words
    FROM lines WHERE content <> ''
), ahead AS (
    SELECT doc_id, list(number) OVER three AS numbers, list(content) OVER three AS texts,
           list(n_words) OVER three AS counts
    FROM contents
    WINDOW three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), runs AS (
    SELECT doc_id, numbers[1] AS first_line, numbers[n] AS last_line, texts[1:n] AS run,
           list_sum(counts[1:n]) AS n_words
    FROM ahead, generate_series(1, 3) AS lengths(n) WHERE n <= len(texts)
), later AS (
    FROM runs WHERE n_words >= 3
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first_line) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS number, true AS gone
    FROM later
), rewritten AS (
    SELECT doc_id, count(*) AS n_lines, count(gone) AS n_removed_lines,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS rest
    FROM lines LEFT JOIN removed USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, CASE WHEN text IS NOT NULL THEN rest END AS text, n_lines, n_removed_lines
FROM documents JOIN rewritten USING (doc_id)
"""


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model trained without the labels of the 25% holdout."""
    documents = _documents(spark, data_dir)
    scored_df = fit_quality_model(documents, trusted_documents(spark, data_dir)).score(
        documents
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality, excluding the holdout set."""
    labels_df = read_corpus_table(spark, data_dir, "labels")
    return labels_df.filter((F.col("quality") == 1) & ~_is_held_out()).select("doc_id")


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the context length ``limit``."""
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    counts_df = count_tokens(_documents(spark, data_dir), tokenizer_file)
    return counts_df.drop("text").withColumn("over_limit", F.col("n_tokens") > limit)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and flag whether it and its source pass."""
    return judge_by_host(read_corpus_table(spark, data_dir, "documents"), host="source")


QUALITY_RULES_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(source, '') AS host, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS i,
           unnest(list_transform(range(1, len(words) - 1), lambda n: words[n:n + 2])) AS three
    FROM split
), repeats AS (
    SELECT doc_id, count(DISTINCT word) AS covered FROM (
        SELECT doc_id, unnest([i, i + 1, i + 2]) AS word
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1)
    ) GROUP BY doc_id
), measured AS (
    SELECT doc_id, host, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           base_failed OR 100 * n_symbols > 10 * word_chars
               OR 100 * n_dup_lines > 30 * len(lines) AS rule_failed
    FROM split LEFT JOIN repeats USING (doc_id)
), hosts AS (
    SELECT host, count(*)::DOUBLE AS n, count_if(rule_failed)::DOUBLE AS failures
    FROM measured GROUP BY host
), moments AS (
    SELECT count(*) AS k, sum(n) AS total, sum(failures) / sum(n) AS mean,
           sum(n * n) AS size_squares, sum(failures * failures / n) AS rate_squares
    FROM hosts
), beta AS (
    SELECT mean, rate_squares - total * mean * mean - mean * (1 - mean) * (k - 1) AS excess,
           mean * (1 - mean) * (total - size_squares / total - (k - 1)) AS largest,
           CASE WHEN excess > 0 AND largest > 0 THEN least(greatest(largest / excess - 1, 1), 1e6)
                ELSE 1e6 END AS strength
    FROM moments
), verdicts AS (
    SELECT host, (failures + mean * strength) / (n + strength) AS host_failure_rate,
           1 - host_failure_rate >= 0.5 * (1 - mean) AS host_kept
    FROM hosts, beta
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       host_kept AND NOT base_failed AS kept, rule_failed, host, host_failure_rate, host_kept
FROM measured JOIN verdicts USING (host)
"""


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing a few word substitutions."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return mark_contaminated(_documents(spark, data_dir), benchmark).drop("text")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-matching licence and all detected licences for each document."""
    return scan_licenses(_documents(spark, data_dir)).select(
        "doc_id",
        "license",
        "terms",
        "dice",
        F.size("license_matches").alias("n_matches"),
        F.array_join("licenses", " AND ").alias("licenses"),
    )


def token_output(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum.

    If ``output_dir`` is not set, the files exist only for the lifetime of the application.
    """
    output_path = output_dir or create_application_folder(spark, "tokens")
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    write_token_files(
        _documents(spark, data_dir), tokenizer_file, output_path, end_id=0
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("id_bytes").alias("ids_crc32")
    )


@frees_scratch
def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, waves: int = 2
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    documents = _documents(spark, data_dir)
    tokenizer_file = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    word_table = word_bpe.WordTable.of(documents, tokenizer_file)

    def process_batch(batch_df: DataFrame) -> DataFrame:
        return digest_decoded(digest_ids(word_table.encode(batch_df)), tokenizer_file)

    return run_in_batches(documents, process_batch, waves)


JOBS = (
    substring_dedup,
    near_dedup,
    line_dedup,
    quality_classifier,
    token_counts,
    quality_rules,
    decontamination,
    license_scan,
    token_output,
    bpe_round_trip,
)


def digest_ids(encoded_df: DataFrame) -> DataFrame:
    """Replace ``id_bytes`` with its SHA-256 digest."""
    return encoded_df.withColumn("ids_sha256", F.sha2("id_bytes", 256)).drop("id_bytes")


def digest_decoded(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace ``ids`` with the SHA-256 digest of the decoded text."""
    decoded_df = word_bpe.decode(encoded_df, tokenizer_file)
    return decoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)

"""Queries that apply the operators to the Parquet tables in a corpus folder, with equivalent DuckDB SQL."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musicmart.llm.batches import sanitize_text
from musicmart.llm.decontamination import find_leaks
from musicmart.llm.jaccard_join import jaccard_join
from musicmart.llm.language_id import fit_language_model, identify_languages
from musicmart.llm.sentence_pieces import encode_pieces
from musicmart.llm.sharding import assign_shards, stored_size
from musicmart.llm.substring_dedup import remove_repeated_passages
from musicmart.llm.token_counts import count_tokens

_WORDS_SQL = r"SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents"

NEAR_DUPLICATE_CLASSES_SQL = f"""
WITH RECURSIVE texts AS ({_WORDS_SQL}),
grams AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS gram
    FROM texts WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM grams),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b ON a.gram = b.gram AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, min(other) AS class_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached GROUP BY doc_id
"""

REPEATED_PASSAGE_REPORT_SQL = f"""
WITH texts AS ({_WORDS_SQL}),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 18)) AS start,
        unnest([array_to_string(words[i:i + 19], ' ') FOR i IN range(1, len(words) - 18)]) AS passage
    FROM texts
),
repeats AS (FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, start) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 20)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_plan(spark: SparkSession, folder: str, shard_count: int = 8) -> DataFrame:
    """Return each document's shard, slot and size, plus a checksum that readers can use to verify the shard.

    Shards are balanced by bytes, so adding a shard moves every boundary. ``grown_shard`` is therefore always null.
    """
    sizes_df = read_table(spark, folder, "documents").select(
        "doc_id",
        stored_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return assign_shards(sizes_df, shard_count, F.col("size")).select(
        *sizes_df.columns,
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_count_report(
    spark: SparkSession,
    folder: str,
    limit: int = 1024,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context length of ``limit`` tokens."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_path).select(
        "doc_id",
        (stored_size() - 1).alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it directly matches."""
    return jaccard_join(read_table(spark, folder, "documents"))


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words removed as repeats, and a hash of the rest joined by single spaces."""
    normalized_text = F.trim(
        F.regexp_replace(
            sanitize_text(), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
        )
    )
    cleaned_df = remove_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return cleaned_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def piece_encodings(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids with BPE-dropout, and whether they decode to the original text."""
    return encode_pieces(
        read_table(spark, folder, "documents").select("doc_id", "text"), model_path
    ).drop("text")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each document contains a benchmark item, along with its best-matching item."""
    docs = read_table(spark, folder, "documents")
    best_match = F.max_by(
        F.struct("item_id", "score", "similarity"),
        F.struct("similarity", -F.col("item_id")),
    )
    leaks_df = (
        find_leaks(docs, read_table(spark, folder, "benchmark"))
        .groupBy("doc_id")
        .agg(best_match.alias("leak"))
    )
    joined_df = docs.select("doc_id").join(leaks_df, "doc_id", "left")
    return joined_df.select(
        "doc_id", F.col("leak").isNotNull().alias("contaminated"), "leak.*"
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", _is_held_out(F.col("doc_id"))
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text", "lang_spans"
    )


def _is_held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 4 == 2

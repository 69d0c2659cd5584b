"""Five-stage pipeline that turns raw documents into training token ids. Each stage reads the previous stage's output.

Each stage takes the session, the documents and the corpus directory. All but the last preserve the input columns.
Extra columns pass through every stage, unless their name collides with an output column of the last stage. Long texts
are never truncated, duplicate rows are treated identically, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musicmart.llm.columns import pack_rows, unpack_rows
from musicmart.llm.decontamination import drop_contaminated
from musicmart.llm.jaccard_join import drop_near_duplicates
from musicmart.llm.language_id import fit_language_model, identify_languages
from musicmart.llm.queries import read_table
from musicmart.llm.sentence_pieces import encode_pieces
from musicmart.llm.substring_dedup import remove_repeated_passages
from musicmart.storage.scratch import resolve_output_folder

MIN_LANGUAGE_SHARE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or have no language covering half their words; impute null ``lang``.

    The model is trained on the documents' own labels. If there are none, every text with a letter is kept as ``und``.
    """
    labelled_df = identify_languages(
        pack_rows(docs, text=F.col("text")), fit_language_model(docs)
    )
    row = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    return unpack_rows(
        labelled_df.filter(F.col("score") >= MIN_LANGUAGE_SHARE).withColumn("row", row)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Rows with no id or no words are always kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of 20 or more words and update ``n_chars``.

    Documents with all their words removed are dropped. Null texts and texts without words pass through unchanged.
    """
    packed_df = pack_rows(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    # Clear the packed copy of the text to avoid shuffling it twice.
    cleaned_df = remove_repeated_passages(
        packed_df.withColumn("row", F.col("row").withField("text", F.lit("")))
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    return unpack_rows(
        cleaned_df.filter("n_removed = 0 OR n_removed < n_words").withColumn("row", row)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids, verified by decoding. Null and empty texts produce no tokens."""
    return encode_pieces(docs).drop("text")


STAGES = [
    ("language_id", keep_identified_languages),
    ("ngram_jaccard_join", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_for_training),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage.

    Output goes to ``output_dir``, or to a new directory under ``spark.checkpoint.dir``. Nothing is overwritten.
    """
    output_root = resolve_output_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = (output_root / name).uri
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from musicmart.llm.vocabularies import SENTENCEPIECE_FILE
from musicmart.operators.frames import create_local_df
from tests.llm.corpora import (
    assert_columns_preserved,
    read_table_rows,
    get_tokenizer_path,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = ["score", "lang_pred", "class_id", "n_removed", "version"]


def write_corpus(spark, corpus_dir, docs, benchmark_text):
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    create_local_df(
        spark, [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, corpus, tmp_path, out):
    vocabulary = {}
    for row in read_table_rows(corpus, "documents"):
        vocabulary.setdefault(row["lang"], {}).update(
            dict.fromkeys(filter(str.isalpha, row["text"].split()))
        )
    unused_words = {lang: iter(words) for lang, words in vocabulary.items()}

    def make_unique_text(length, lang="en"):
        return " ".join(next(unused_words[lang]) for _ in range(length))

    passage = make_unique_text(60)
    benchmark_text = make_unique_text(30)
    original = make_unique_text(300)
    suffix = make_unique_text(40)
    clean_docs = {
        10 * i + lang_index: (make_unique_text(50, lang), lang)
        for i in range(30)
        for lang_index, lang in enumerate(unused_words)
    }
    clean_docs |= {
        400: (original, "en"),
        401: (f"{make_unique_text(80)} {passage}", "en"),
        402: (make_unique_text(20_000), "en"),
    }
    dirty_docs = {
        500: (None, "en"),
        501: ("", None),
        502: (" ".join(make_unique_text(30, lang) for lang in unused_words), None),
        510: (original, "en"),
        511: (f"{original} {make_unique_text(5)}", "en"),
        520: (f"{passage} {suffix}", "en"),
        521: (passage, "en"),
        530: (f"{make_unique_text(50)} {benchmark_text.upper()}", "en"),
        None: (make_unique_text(40, "de"), None),
    }
    rows = [
        (doc_id, text, lang, None, len(text or ""))
        for doc_id, (text, lang) in (clean_docs | dirty_docs).items()
    ]
    docs = with_conflicting_columns(
        create_local_df(spark, [*rows, rows[0]], DOCUMENTS_SCHEMA), *CONFLICTING_COLUMNS
    )
    encoded_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, docs, benchmark_text), out
    )

    remaining_ids = {*clean_docs, *dirty_docs}
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [{500, 501, 502}, {510, 511}, {521}, {530}]
    ):
        stage_df, remaining_ids = (
            spark.read.parquet(f"{out}/{name}"),
            remaining_ids - dropped_ids,
        )
        assert stage_df.dtypes == docs.dtypes
        assert {row.doc_id for row in stage_df.collect()} == remaining_ids

    tokenizer = SentencePieceProcessor(
        model_file=str(get_tokenizer_path(SENTENCEPIECE_FILE))
    )
    expected = clean_docs | {520: (suffix, "en"), None: (dirty_docs[None][0], "de")}
    actual = {
        row.doc_id: (tokenizer.decode(row.token_ids), row.lang, row.n_chars)
        for row in encoded_df.collect()
    }
    assert actual == {
        doc_id: (text, lang, len(text)) for doc_id, (text, lang) in expected.items()
    }
    assert encoded_df.count() == len(expected) + 1
    assert_columns_preserved(encoded_df, *CONFLICTING_COLUMNS)


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark,
            write_corpus(
                spark, tmp_path, create_local_df(spark, [], DOCUMENTS_SCHEMA), ""
            ),
        ).count()
        == 0
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_nulls_and_empty_text(spark, corpus, name, stage):
    docs = create_local_df(
        spark,
        [(None,) * 5, (None,) * 5, (1, "", None, None, None), (2, None, "en", "a", 0)],
        DOCUMENTS_SCHEMA,
    )
    assert len(stage(spark, docs, corpus).collect()) == (
        0 if name == "language_id" else 4
    )

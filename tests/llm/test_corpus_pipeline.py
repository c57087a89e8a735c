"""Tests that each pipeline stage takes effect and leaves clean documents unchanged."""

from pyspark.sql.functions import lit

import corpus_pipeline
from farelake.llm.vocabulary import WORD_BPE
from farelake.session import materialize
from tests.llm.texts import replace_random_words, generate_prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "kept",
    "score",
    "rejected",
    "row",
    "_row",
    "_key",
    "n_lines",
    "token_ids",
    "offset",
)


def generate_single_line_text(num_words: int, seed: int) -> str:
    return generate_prose(num_words, seed).replace("\n", " ")


def test_each_stage_removes_its_injected_defects(spark, library_encoding):
    clean = {doc_id: generate_prose(120 + doc_id, doc_id) for doc_id in range(40)}
    clean |= {
        40: generate_single_line_text(400, 40),
        41: generate_prose(20_000, 41),
        None: generate_prose(150, 42),
    }
    unique_text = generate_single_line_text(100, 43)
    repeated_lines = "\n".join(clean[0].split("\n")[:4])
    unknown_lang_text = generate_prose(
        200, 44, list(map(chr, range(0x430, 0x450))), ["и"]
    )
    injected = {50: None, 51: "", 52: "spam " * 99, 53: unknown_lang_text, 54: clean[1]}
    injected |= {
        55: f"{unique_text}\n{repeated_lines}",
        56: replace_random_words(clean[40], 2, 1),
    }
    input_rows = [
        (doc_id, text, "en" if doc_id in clean else None, None, text and len(text) or 0)
        for doc_id, text in [*clean.items(), (2, clean[2]), *injected.items()]
    ]
    docs = spark.createDataFrame(input_rows, SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )
    expected_dtypes, dropped_ids = docs.dtypes, []

    *filters, (_, pack) = corpus_pipeline.PIPELINE_STAGES
    for _, stage in filters:
        input_df, docs = docs, materialize(stage(spark, docs, "unused"))
        assert docs.dtypes == expected_dtypes
        dropped_df = input_df.select("doc_id").exceptAll(docs.select("doc_id"))
        dropped_ids.append(sorted(row.doc_id for row in dropped_df.collect()))

    assert dropped_ids == [[50, 51, 52], [53], [54], [2, 56]]
    texts = clean | {55: unique_text}
    actual = {
        row.doc_id: (row.text, row.n_chars, *{*row[5:]}) for row in docs.collect()
    }
    assert actual == {
        doc_id: (text, len(text), "extra") for doc_id, text in texts.items()
    }
    ids = {doc_id: [] for doc_id in texts}
    for piece in pack(spark, docs, "unused").orderBy("piece").collect():
        ids[piece.doc_id] += piece.token_ids
    assert ids == {
        key: [*library_encoding(WORD_BPE, text).ids, 0] for key, text in texts.items()
    }


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in packed_df.columns and packed_df.isEmpty()

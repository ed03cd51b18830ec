import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from changescope.llm.inputs import DOCUMENT_COLUMNS, PIECE_BPE, tokenizer_file
from changescope.llm.stages import encode_documents, keep_one_per_group
from tests.llm.corpus import prose, words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RNG = random.Random(0)
CLEAN_TEXTS = [prose(RNG, 150) for _ in range(39)] + [
    "\n".join(prose(RNG, 30) for _ in range(8))
]
QUESTION = prose(RNG, 15)
FOOTER = prose(RNG, 9)
REMARK = prose(RNG, 30)


def make_low_quality_text() -> str:
    return " ".join(f"{word.upper()}!!" for word in words(RNG, 60))


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write input tables with clean documents followed by one case for each stage to filter out."""
    near_duplicate = CLEAN_TEXTS[1].split()
    near_duplicate[20] = near_duplicate[90] = "bababababa"
    stage_cases = [
        FOOTER,
        f"{REMARK}\n{FOOTER}",
        CLEAN_TEXTS[0],
        " ".join(near_duplicate),
        f"{prose(RNG, 30)} {QUESTION}",
    ]
    shared_lines = CLEAN_TEXTS[-1].rpartition("\n")[0]
    texts = (
        CLEAN_TEXTS
        + stage_cases
        + [make_low_quality_text() for _ in range(19)]
        + [f"{shared_lines}\n{prose(RNG, 30)}"]
    )
    ids = list(range(len(texts)))
    labelled_ids = [*range(30), *range(45, 60)]
    tables = {
        "documents": dict(
            doc_id=ids,
            text=texts,
            lang=["en"] * 65,
            source=["web"] * 65,
            n_chars=list(map(len, texts)),
        ),
        "labels": dict(
            doc_id=labelled_ids,
            quality=[int(id_ < 45) for id_ in labelled_ids],
            toxic=[0] * 45,
        ),
        "benchmark": dict(item_id=[1], text=[QUESTION]),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), path / f"{name}.parquet")
    return str(path)


def test_pipeline_applies_each_filter_and_encodes_clean_documents(spark, folder):
    rows = sorted(corpus_pipeline.run(spark, folder).collect())
    assert [(row.doc_id, row.text) for row in rows] == list(
        enumerate([*CLEAN_TEXTS, FOOTER, REMARK])
    )
    reference = SentencePieceProcessor(model_file=tokenizer_file(PIECE_BPE))
    assert all(
        row.n_chars == len(row.text) and row.token_ids == reference.encode(row.text)
        for row in rows
    )


def test_keeps_first_remaining_document_per_original_group_and_rewritten_texts(
    spark, tmp_path
):
    def make_docs(texts: dict[int, str]):
        return spark.createDataFrame(
            [(*row, None, None, None) for row in texts.items()], SCHEMA
        ).coalesce(2)

    last_lines = {id_: prose(random.Random(id_), 8) for id_ in range(1, 7)}
    originals = {
        id_: f"{CLEAN_TEXTS[id_ > 4]}\n{line}" for id_, line in last_lines.items()
    } | {7: CLEAN_TEXTS[2]}
    make_docs(originals).write.parquet(str(tmp_path / "documents.parquet"))
    docs = make_docs(
        {
            2: last_lines[2],
            3: last_lines[3],
            4: CLEAN_TEXTS[3],
            5: originals[5],
            6: last_lines[6],
            7: CLEAN_TEXTS[2],
        }
    )
    assert sorted(
        row.doc_id for row in keep_one_per_group(spark, docs, str(tmp_path)).collect()
    ) == [2, 4, 5, 7]


@pytest.mark.parametrize(
    ("name", "staying"),
    [
        ("quality_classifier", [0, 3, 3, 4]),
        ("line_dedup", [0, 1, 2, 3, 3, 4]),
        ("minhash_near_dedup", [0, 1, 2, 3, 4]),
        ("benchmark_decontamination", [0, 1, 2, 3, 3, 4]),
        ("sentencepiece_encoding", [0, 1, 2, 3, 3, 4]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, staying):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [
        (None, CLEAN_TEXTS[0]),
        (1, None),
        (2, ""),
        (3, CLEAN_TEXTS[1]),
        (3, CLEAN_TEXTS[1]),
        (4, prose(random.Random(1), 30_000)),
    ]
    docs = spark.createDataFrame(
        [(*row, None, None, None) for row in rows], SCHEMA
    ).coalesce(2)
    conflicting_columns = [
        f"'old' AS {column}"
        for column in ("selected", "removed_lines", "doc", "contaminated", "token_ids")
    ]
    result = stage(spark, docs.selectExpr("*", *conflicting_columns), folder)
    assert sorted(row.doc_id or 0 for row in result.collect()) == staying
    assert result.dtypes[: len(DOCUMENT_COLUMNS)] == docs.dtypes
    assert result.dtypes == docs.dtypes or stage is corpus_pipeline.STAGES[-1][1]
    assert stage(spark, docs.limit(0), folder).collect() == []


@pytest.mark.parametrize(("own_limit", "most_rows"), [(None, 12), ("300k", 4)])
def test_encoding_limits_arrow_batch_size_and_respects_session_override(
    spark, own_limit, most_rows
):
    session = spark.newSession()
    if own_limit:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", own_limit)
    docs = session.range(0, 60, 1, 1).selectExpr(
        "id AS doc_id",
        "repeat('word ', 20000) || id AS text",
        "'en' AS lang",
        "'web' AS source",
        "0L AS n_chars",
    )
    assert encode_documents(session, docs, "").filter("is_lossless").count() == 60
    batch_size_udf = F.arrow_udf(
        lambda texts: pa.array([len(texts)] * len(texts)), "long"
    )
    assert docs.select(F.max(batch_size_udf("text"))).first()[0] <= most_rows

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tagflow.llm.queries import TOKENIZER_FILE
from tagflow.session import materialize
from tests.helpers import collect_rows, table
from tests.llm.corpus import generate_sentence

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, score string"
)
BENCHMARK_QUESTION = (
    "Which of the following made up towns lies furthest to the north of all?"
)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write synthetic tables that exercise every stage; return their directory and expected texts."""
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("corpus")
    clean_texts = {
        doc_id: f"{generate_sentence(rng, 30)}\n{generate_sentence(rng, 30)}"
        for doc_id in range(40)
    }
    low_quality_texts = {
        doc_id: generate_sentence(rng, 40).upper().replace(" ", "!! ")
        for doc_id in range(40, 60)
    }
    unique_line = generate_sentence(rng, 25)
    null_id_text = generate_sentence(rng, 25)
    rows = [
        *clean_texts.items(),
        *low_quality_texts.items(),
        (60, clean_texts[0]),
        (61, clean_texts[1].split("\n")[0].replace(" ", "s ", 1) + f"\n{unique_line}"),
        (62, clean_texts[2].replace("\n", " ")),
        (63, f"{generate_sentence(rng, 30)} {BENCHMARK_QUESTION}"),
        (3, clean_texts[3]),
        (64, None),
        (65, ""),
        (None, null_id_text),
    ]
    tables = {
        "documents": table(
            spark,
            DOCUMENTS_SCHEMA,
            [(*row, None, "web", None, "extra") for row in rows],
        ),
        "labels": table(
            spark, "doc_id long, quality int", [(n, int(n < 40)) for n in range(60)]
        ),
        "benchmark": table(
            spark, "item_id long, text string", [(1, BENCHMARK_QUESTION), (2, None)]
        ),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir), [*clean_texts.values(), unique_line, null_id_text]


def test_packed_tokens_decode_to_clean_texts(spark, corpus):
    data_dir, expected = corpus
    packed_df = corpus_pipeline.run(spark, data_dir)
    chunks = sorted(collect_rows(packed_df.select("sequence_id", "offset", "ids")))
    ids = np.frombuffer(b"".join(ids for *_, ids in chunks), "<u4").tolist()
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    assert tokenizer.decode(ids) == "".join(
        text + tokenizer.decode([0]) for text in expected
    )


def test_intermediate_stages_return_document_schema_on_empty_input(spark, corpus):
    empty_df = materialize(table(spark, DOCUMENTS_SCHEMA, []))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, empty_df, corpus[0])
        assert result_df.dtypes == empty_df.drop("score").dtypes
        assert result_df.collect() == []

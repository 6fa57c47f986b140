"""End-to-end pipeline tests on the shared corpus with injected cases. The credentials are fake."""

import shutil

import pandas as pd
import pytest

import corpus_pipeline
from tamis.llm.corpus import SCHEMAS
from tamis.sources.tables import create_small_dataframe
from tests.llm.samples import EDGE_CASE_ROWS, with_clashing_columns
from tests.llm.test_byte_bpe import REFERENCE_ENCODER
from tests.support import data_folder, read_pandas

CLEAN, COPY, NEAR_COPY, JUNK, LEAK, SECRET = range(10**6, 10**6 + 6)


@pytest.fixture(scope="module")
def planted():
    words = " ".join(read_pandas(data_folder("sf0.01"), "benchmark").text).split()
    clean_text, leak_prefix, secret_prefix = (
        " ".join(words[start::3][:300]) for start in range(3)
    )
    item_words = read_pandas(data_folder("sf0.01"), "benchmark").text[0].split()
    return {
        CLEAN: clean_text,
        COPY: clean_text,
        NEAR_COPY: f"{clean_text} and the end",
        JUNK: " ".join(f"{word.upper()}!!" for word in words[:200]),
        LEAK: " ".join([leak_prefix, *item_words[:6], "replaced", *item_words[7:]]),
        SECRET: f"{secret_prefix} password=made-up-value end",
    }


@pytest.fixture(scope="module")
def stages(spark, planted, tmp_path_factory):
    """Run the pipeline and return its input table followed by each stage's output."""
    input_dir = tmp_path_factory.mktemp("corpus")
    output_dir = tmp_path_factory.mktemp("stages")
    for name in ("labels", "benchmark"):
        shutil.copy(data_folder("sf0.01") / f"{name}.parquet", input_dir)
    base_pdf = read_pandas(data_folder("sf0.01"), "documents")
    rows = [
        (doc_id, text, "en", "planted", len(text)) for doc_id, text in planted.items()
    ]
    docs_pdf = pd.concat(
        [base_pdf, pd.DataFrame(rows, columns=base_pdf.columns)], ignore_index=True
    )
    docs_pdf.to_parquet(input_dir / "documents.parquet")
    corpus_pipeline.run(spark, str(input_dir), str(output_dir))
    tables = [
        docs_pdf,
        *(read_pandas(output_dir, name) for name, _ in corpus_pipeline.STAGES),
    ]
    return [table.set_index("doc_id").sort_index() for table in tables]


def test_each_filter_stage_drops_expected_documents(stages, planted):
    for before, after, dropped_ids in zip(
        stages, stages[1:], [{JUNK}, {COPY, NEAR_COPY}, {LEAK}]
    ):
        assert set(before.index.difference(after.index)) & planted.keys() == dropped_ids
        assert after.equals(before.loc[after.index]) and len(after) > 0.75 * len(before)


def test_redacts_secrets_then_tokenizes(stages, planted):
    *_, before, redacted, encoded = stages
    assert redacted.text[SECRET] == planted[SECRET].replace(
        "password=made-up-value", "[REDACTED]"
    )
    is_changed = redacted.text != before.text
    assert is_changed.mean() < 0.1 and redacted[~is_changed].equals(before[~is_changed])
    assert redacted.n_chars[is_changed].equals(redacted.text[is_changed].str.len())
    assert encoded.token_ids.map(
        lambda ids: REFERENCE_ENCODER.decode(ids.tolist())
    ).equals(redacted.text)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_empty_and_edge_case_input(spark, name, stage, rows):
    df = create_small_dataframe(
        spark, [(*row, None, None, None) for row in rows], SCHEMAS["documents"]
    )
    docs_df = with_clashing_columns(df)
    result_df = stage(spark, docs_df, str(data_folder()))
    assert result_df.dtypes == docs_df.dtypes or name == corpus_pipeline.STAGES[-1][0]
    assert len(rows) // 2 <= len(result_df.collect()) <= len(rows)

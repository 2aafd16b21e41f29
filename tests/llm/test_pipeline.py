from collections import Counter
from hashlib import sha256

import duckdb
import pytest

import corpus_pipeline
from cardmill.llm import queries
from cardmill.scratch import materialize
from cardmill.specs import read_spec
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_low_quality_text,
    generate_clean_text,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize("query", [queries.passage_removals, queries.exact_copy_groups])
def test_queries_match_reference_sql(spark, samples, query):
    source_dir = samples / "sf0.01"
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{source_dir}/documents.parquet'"
    )
    actual = query(spark, str(source_dir)).toArrow()
    expected = connection.sql(read_spec(query)).to_arrow_table()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def test_each_stage_transforms_previous_stage_output(spark, draw):
    clean = dict(
        enumerate(
            [
                *(generate_clean_text(draw, 200) for _ in range(40)),
                generate_clean_text(draw, 50_000),
            ]
        )
    )
    exact_duplicates = {100 + n: clean[n].replace("\n", "") for n in range(5)}
    near_duplicates = {
        200 + n: replace_random_words(draw, clean[n], 1) for n in range(3, 10)
    }
    low_quality = dict(
        enumerate(
            [
                *(generate_low_quality_text(draw, kind) for kind in range(8)),
                *EDGE_CASE_TEXTS,
            ],
            300,
        )
    )
    docs = documents(
        spark,
        [
            *(clean | exact_duplicates | near_duplicates | low_quality).items(),
            (0, clean[0]),
            (None, None),
        ],
    )
    outputs = [docs]
    for _name, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], "unused")))
    _, filtered_df, exact_deduped_df, near_deduped_df, mixed_df, tokens_df = outputs

    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    assert (
        collect_by_id(filtered_df, "text") == clean | exact_duplicates | near_duplicates
    )
    assert collect_by_id(exact_deduped_df, "text") == clean | near_duplicates
    assert collect_by_id(near_deduped_df, "text") == clean
    copy_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert max(copy_counts.values()) == 2
    expected = [
        (doc_id, sha256(clean[doc_id].encode()).hexdigest())
        for doc_id in copy_counts.elements()
    ]
    assert_same_rows(tokens_df.select("doc_id", "decoded_sha256"), expected)


def test_empty_input(spark, tmp_path):
    documents(spark, {}).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

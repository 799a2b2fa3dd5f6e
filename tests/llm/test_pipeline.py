"""End-to-end tests of the five pipeline stages on a synthetic corpus with an injected case for each."""

import random

import corpus_pipeline
from tests.helpers import texts
from tests.llm.inputs import replace_random_words, generate_text, table
from tillhouse.sources.scratch import materialize

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "\nAll rights are reserved by the invented publisher."


def write_auxiliary_tables(spark, store, labels, benchmark_items):
    store.replace("labels", table(spark, "doc_id long, quality int", labels))
    store.replace(
        "benchmark", table(spark, "item_id long, text string", benchmark_items)
    )


def test_each_stage_removes_only_its_injected_case(spark, folder):
    rng = random.Random(1)
    clean = {doc_id: generate_text(rng, 150) for doc_id in range(60)}
    junk = {
        doc_id: generate_text(rng, 150).replace(" ", " $$$ ")
        for doc_id in range(60, 80)
    }
    injected = {doc_id: clean[doc_id] + FOOTER for doc_id in (1, 2, 3)} | {
        90: replace_random_words(rng, clean[5], 1)
    }
    edge_cases = {
        91: None,
        92: "",
        93: generate_text(rng, 30_000),
        None: generate_text(rng, 150),
    }
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [
            *(clean | junk | injected | edge_cases).items(),
            (9, clean[9]),
        ]
    ]
    labels = [
        (doc_id, int(doc_id not in junk)) for doc_id in (*range(10, 75), 91, 92, 93)
    ]
    write_auxiliary_tables(
        spark, folder, labels, [(1, " ".join(clean[7].split()[20:40]))]
    )

    docs_df = table(spark, COLUMNS, rows)
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs_df, folder.root), "stage")
        assert name == "packing" or result_df.dtypes == docs_df.dtypes
        docs_df, ids_by_stage[name] = result_df, {
            doc_id for (doc_id,) in result_df.select("doc_id").collect()
        }
        if name == "line_dedup":
            expected = [(text, len(text)) for text in (clean[1], clean[2], injected[3])]
            assert texts(
                result_df.filter("doc_id between 1 and 3"), "text", "n_chars"
            ) == sorted(expected)

    assert (
        ids_by_stage["quality"]
        == ids_by_stage["line_dedup"]
        == {*clean, *injected, *edge_cases}
    )
    assert ids_by_stage["line_dedup"] - ids_by_stage["near_duplicates"] == {90}
    assert ids_by_stage["near_duplicates"] - ids_by_stage["decontamination"] == {7}
    assert ids_by_stage["packing"] == ids_by_stage["decontamination"]


def test_empty_corpus_returns_no_rows(spark, folder):
    folder.replace("documents", table(spark, COLUMNS, []))
    write_auxiliary_tables(spark, folder, [], [])
    assert corpus_pipeline.run(spark, folder.root).collect() == []

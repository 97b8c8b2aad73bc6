"""Tests for the corpus jobs and pipeline, using stored and synthetic tables."""

import os
import random
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from cohortmill.llm import queries
from cohortmill.llm.packing import PackingRules
from cohortmill.sources.tables import table_path
from cohortmill.sources.workspace import Workspace
from tests.llm import test_alignment
from tests.llm.made_up import ODD_TEXTS, apply_random_edits, junk, prose, rude, words_of
from tests.llm.test_jaccard_join import brute_force
from tests.llm.test_packing import assert_valid
from tests.support import assert_same_rows, to_pandas_df, stored, values

TABLES = ("documents", "labels", "embeddings", "pages")
JOBS = """
    piece_round_trip url_verdicts quality_scores nearest_vectors rule_verdicts
    repeated_passages license_findings toxicity_scores near_duplicate_classes packed_sequences
    token_alignments document_shards
""".split()


def run_all(spark, sf_dir: str) -> dict:
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(
                JOBS,
                pool.map(
                    lambda name: to_pandas_df(getattr(queries, name)(spark, sf_dir)),
                    JOBS,
                ),
            )
        )


def write_tables(output_dir, schema_dir: str, **tables: list[dict]) -> str:
    for name in TABLES:
        schema = pq.read_schema(table_path(schema_dir, name))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            table_path(output_dir, name),
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def texts(corpus) -> dict[int, str]:
    return stored(corpus, "documents").set_index("doc_id").text.sort_index().to_dict()


@pytest.fixture(scope="module")
def results(spark, corpus) -> dict:
    return run_all(spark, corpus)


@pytest.mark.parametrize("name", ["nearest_vectors", "repeated_passages"])
def test_job_matches_sql_definition(results, corpus, name):
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(table_path(corpus, table)).create_view(table)
        assert_same_rows(
            results[name], pa.table(conn.sql(queries.build_definition_sql(name)))
        )


def test_jobs_return_one_row_per_document_or_page(results, texts, corpus):
    for name in set(JOBS) - {"url_verdicts", "nearest_vectors", "packed_sequences"}:
        assert sorted(results[name].doc_id) == list(texts), name
    assert sorted(results["url_verdicts"].page_id) == sorted(
        stored(corpus, "pages").page_id
    )


def test_near_duplicate_classes_match_brute_force(results, texts):
    assert sorted(
        results["near_duplicate_classes"].itertuples(index=False)
    ) == brute_force(list(texts.values()))


def test_round_trip_digests_match_sentencepiece(results, texts, tokenizer_file):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_file(queries.PIECE_MODEL)
    )
    for row in results["piece_round_trip"].itertuples():
        ids = tokenizer.encode(texts[row.doc_id])
        digests = [
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), tokenizer.decode(ids))
        ]
        assert list(row[2:]) == [len(ids), *digests, len(texts[row.doc_id].encode())]


def test_packing_preserves_all_tokens_with_near_minimal_sequence_count(
    results, texts, tokenizer_file
):
    packed = results["packed_sequences"]
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.PACKING_TOKENIZER))
    expected = []
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        pieces = enumerate(np.split(ids, range(2048, len(ids), 2048)))
        expected += [
            (doc_id, index, 2048 * index, len(piece), zlib.crc32(piece))
            for index, piece in pieces
        ]
    assert sorted(row[:5] for row in packed.itertuples(index=False)) == expected
    assert_valid(packed, PackingRules())
    assert packed.sequence_id.nunique() <= 1.01 * packed.length.sum() / 2048


def test_alignments_and_support_match_reference_tokenizers(
    results, texts, tokenizer_file
):
    paths = [
        tokenizer_file(name) for name in (queries.BYTE_TOKENIZER, queries.PIECE_MODEL)
    ]
    aligned = [
        test_alignment.brute_force(text, paths, "same_end") for text in texts.values()
    ]
    expected = []
    for doc_id, doc, support in zip(
        texts,
        aligned,
        test_alignment.expected_support([doc["linked_ids"] for doc in aligned]),
    ):
        digest = doc["notation"] and sha256(doc["notation"].encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(doc["ids_a"]),
                len(doc["ids_b"]),
                len(doc["group_ends"]),
                *support,
                digest,
            )
        )
    assert sorted(results["token_alignments"].itertuples(index=False)) == expected


def test_shards_cover_all_documents_and_row_counts_differ_by_at_most_one(
    results, texts
):
    shards = results["document_shards"].sort_values("doc_id")
    contents = [text.encode() for text in texts.values()]
    assert list(zip(shards["size"], shards.text_crc32)) == [
        (len(data) + 8, zlib.crc32(data)) for data in contents
    ]
    slots = {
        shard: sorted(shard_slots)
        for shard, shard_slots in shards.groupby("shard").slot
    }
    assert slots == {
        shard: list(range(len(texts) // 24 + (shard < len(texts) % 24)))
        for shard in range(24)
    }


@pytest.mark.parametrize(
    ("name", "label", "least"),
    [("quality_scores", "quality", 0.98), ("toxicity_scores", "toxic", 0.94)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, results, corpus, tmp_path, name, label, least
):
    scores = results[name]
    labels = stored(corpus, "labels")
    n_folds, fold = queries.HELD_OUT_FOLDS[label]
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % n_folds == fold for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(labels)
    assert (held_out.predicted == held_out[label]).mean() >= least
    is_minority, predicted_minority = (
        held_out[column] != held_out[label].median() for column in (label, "predicted")
    )
    assert (
        predicted_minority[is_minority].mean()
        >= {"quality": 0.9, "toxic": 2 / 3}[label]
    )
    assert is_minority[predicted_minority].mean() >= 0.8

    labels.loc[labels.doc_id.isin(held_out.doc_id), label] ^= 1
    documents = stored(corpus, "documents").assign(lang=None, source=None)
    flipped_dir = write_tables(
        tmp_path,
        corpus,
        documents=documents.to_dict("records"),
        labels=labels.to_dict("records"),
    )
    rescored = to_pandas_df(getattr(queries, name)(spark, flipped_dir))
    np.testing.assert_allclose(
        rescored.sort_values("doc_id").score,
        scores.sort_values("doc_id").score,
        atol=1e-3,
    )


def test_jobs_and_pipeline_handle_empty_tables(spark, corpus, results, tmp_path):
    empty_tables_dir = write_tables(tmp_path, corpus)
    for name, df in run_all(spark, empty_tables_dir).items():
        assert df.empty and list(df) == list(results[name]), name
    assert corpus_pipeline.run(spark, empty_tables_dir).collect() == []


def test_cli_prints_final_table_path(
    spark, small_tables, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", small_tables, str(tmp_path)])
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    corpus_pipeline.main()
    packed = to_pandas_df(spark.read.parquet(capsys.readouterr().out.strip()))
    assert set(packed.doc_id) == set(stored(small_tables, "documents").doc_id)


def test_run_resumes_only_with_same_tokenizer(
    spark, small_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, sf_dir: docs)]
    )
    corpus_pipeline.run(spark, small_tables, tmp_path / "out")
    corpus_pipeline.run(spark, small_tables, tmp_path / "out")
    (tmp_path / queries.PACKING_TOKENIZER).write_text("{}")
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    corpus_pipeline.run(spark, small_tables, tmp_path / "out")
    assert len(list((tmp_path / "out" / "copy").iterdir())) == 2


def test_each_pipeline_stage_removes_expected_documents(spark, corpus, tmp_path):
    rng = random.Random(3)
    generators = [junk, rude, prose, prose, prose, prose] * 100
    texts = [gen(rng, rng.randint(150, 300)) for gen in generators]
    unique_text = prose(rng, 200)
    texts += [
        texts[2],
        apply_random_edits(rng, texts[3], 1),
        f"{unique_text} {texts[4]}",
        " ".join(words_of(texts[5])[:70]),
    ]
    documents = [
        {"doc_id": i, "text": text, "n_chars": len(text)}
        for i, text in enumerate(texts)
    ]
    labels = [
        {"doc_id": i, "quality": int(gen != junk), "toxic": int(gen == rude)}
        for i, gen in enumerate(generators)
    ]
    sf_dir = write_tables(tmp_path, corpus, documents=documents, labels=labels[:500])
    packed = to_pandas_df(corpus_pipeline.run(spark, sf_dir, tmp_path / "out"))

    remaining_ids = set(range(len(texts)))
    dropped_ids_by_stage = [range(0, 600, 6), range(1, 600, 6), [600, 601], [603]]
    for (name, _), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs = to_pandas_df(Workspace(spark, tmp_path / "out").read(name))
        remaining_ids = remaining_ids - set(dropped_ids)
        assert (tuple(docs), sorted(docs.doc_id)) == (
            corpus_pipeline.DOCUMENT_COLUMNS,
            sorted(remaining_ids),
        ), name
    assert docs.text[docs.doc_id == 602].item() == f"{unique_text} "
    assert docs.n_chars.tolist() == docs.text.str.len().tolist()
    assert set(packed.doc_id) == remaining_ids


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(
    spark, table, small_tables, rng, monkeypatch, name, stage
):
    texts = [*ODD_TEXTS, prose(rng, 60_000)]
    if fit_func_name := {
        "quality_classifier": "quality_model",
        "toxicity": "toxicity_model",
    }.get(name):
        model = getattr(queries, fit_func_name)(spark, small_tables)
        monkeypatch.setattr(queries, fit_func_name, lambda *_: model)
    rows = [
        (i, text, None, None, None, "extra", "extra")
        for i, text in [*enumerate(texts), (None, "no id")]
    ] * 2
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, n_words string"
    result = stage(spark, table(rows, schema), small_tables).collect()
    if name == "best_fit_packing":
        assert sum(row.piece == 0 for row in result) == len(rows)
    elif fit_func_name:
        predictions = [
            score >= 0.5
            for score in values(model.transform(table(rows, schema)), "score")
        ]
        expected = [
            row[:5]
            for row, predicted in zip(rows, predictions)
            if predicted == (name == "quality_classifier")
        ]
        assert Counter(map(tuple, result)) == Counter(expected)
    else:
        assert set(map(tuple, result)) <= {row[:5] for row in rows}
        n_distinct = len({tuple(words_of(text)) for text in texts})
        assert (
            len(result)
            == {"jaccard_join": n_distinct + 2, "substring_dedup": len(rows)}[name]
        )

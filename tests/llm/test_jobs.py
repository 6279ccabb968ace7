"""Integration tests for the built-in jobs and the pipeline on the sample corpus."""

import hashlib
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, documents, make_edge_case_documents
from tests.llm.test_pii import reference_spans
from tests.llm.test_quality import measures
from tests.llm.test_simhash import (
    find_pairs_within_hamming_distance,
    reference_connected_components,
    reference_simhash,
)
from tests.llm.test_token_counts import build_reference_tokenizer
from tests.support import frame
from wakeline.llm import jobs
from wakeline.llm.pii import KINDS
from wakeline.llm.token_counts import WordPieces
from wakeline.llm.tokenizer import resolve_tokenizer_path

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def corpus(data_dir):
    docs, labels = (
        pd.read_parquet(f"{data_dir}/{n}.parquet") for n in ("documents", "labels")
    )
    return docs.merge(labels, how="left").set_index("doc_id").sort_index()


@pytest.fixture
def run(spark, data_dir):
    return lambda job: job(spark, data_dir).toPandas().set_index("doc_id").sort_index()


def encode_texts(texts, tokenizer_name, eos_id):
    encoded = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name)).encode_batch(
        list(texts), False, False
    )
    return [np.array([*encoding.ids, eos_id], "<u4") for encoding in encoded]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_counts(run, corpus):
    tokenizer = build_reference_tokenizer(
        WordPieces.load(resolve_tokenizer_path(jobs.PIECE_MODEL))
    )
    expected = list(map(len, tokenizer.encode_batch(list(corpus.text))))
    assert run(jobs.token_counts).n_tokens.tolist() == expected


def test_quality_verdicts(run, corpus):
    result = run(jobs.quality_verdicts)
    assert list(result.iloc[:, :5].itertuples(index=False)) == list(
        map(measures, corpus.text)
    )
    assert result.kept[(corpus.quality == 1) & ~result.base_failed].mean() >= 0.99
    assert result.kept[corpus.quality == 0].mean() <= 0.02


def test_near_duplicates(run, corpus):
    result = run(jobs.near_duplicates)
    sample_texts = corpus.text[::10]
    assert result.fingerprint[::10].tolist() == [
        f"{reference_simhash(t):016x}" for t in sample_texts
    ]
    fingerprints = pd.Series(
        [int(text, 16) for text in result.fingerprint], result.index, dtype=object
    )
    component_ids = {
        f: min(group)
        for group in reference_connected_components(
            find_pairs_within_hamming_distance(set(fingerprints), 2)
        )
        for f in group
    }
    group_keys = [
        str(component_ids.get(fingerprint, fingerprint)) for fingerprint in fingerprints
    ]
    assert result.component_id.equals(
        result.index.to_series().groupby(group_keys).transform("min")
    )


def test_token_file_contents(run, corpus):
    result = run(jobs.token_file_contents)
    ids = encode_texts(corpus.text, jobs.FILE_TOKENIZER, 2)
    assert result.ids_crc32.tolist() == list(map(zlib.crc32, ids))
    assert (result.start + result.n_tokens).tolist() == np.cumsum(
        list(map(len, ids))
    ).tolist()


def test_piece_round_trips(run, corpus):
    tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(jobs.PIECE_MODEL)
    )
    result = run(jobs.piece_round_trips)
    ids = tokenizer.encode(list(corpus.text))
    assert result.ids_sha256.tolist() == [
        sha256(",".join(map(str, row))) for row in ids
    ]
    assert result.decoded_sha256.tolist() == list(map(sha256, tokenizer.decode(ids)))


def test_packed_pieces(run, corpus):
    result = run(jobs.packed_pieces)
    ids = encode_texts(corpus.text, jobs.PACKING_TOKENIZER, 0)
    expected = [
        zlib.crc32(row[i : i + 2048]) for row in ids for i in range(0, len(row), 2048)
    ]
    assert result.sort_values(["doc_id", "piece"]).ids_crc32.tolist() == expected
    sequence_lengths = result.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() <= 2048
    assert len(sequence_lengths) <= sequence_lengths.sum() / 2048 + 2


def test_hilbert_shards(run, corpus):
    result = run(jobs.hilbert_shards)
    assert result.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in corpus.text
    ]
    assert result["size"].tolist() == [len(text.encode()) + 8 for text in corpus.text]
    shard_sizes = result.groupby("shard").size()
    assert (len(shard_sizes), shard_sizes.max() - shard_sizes.min()) == (24, 1)
    assert corpus.lang.groupby(result.shard).nunique().mean() < 2.5


def test_personal_data(run, corpus):
    def serialize_reference_spans(text):
        spans = sorted(
            reference_spans(text), key=lambda span: (span[1], KINDS.index(span[0]))
        )
        return ",".join(":".join(map(str, span)) for span in spans)

    result = run(jobs.personal_data)
    expected = corpus.text.map(serialize_reference_spans)
    assert result.base_sha256.tolist() == list(map(sha256, expected))
    assert (result.spans[expected == ""] == "").all()
    assert result[[f"n_{kind}" for kind in KINDS]].sum().min() > 0


def test_toxicity_scores(run, corpus):
    result = run(jobs.toxicity_scores)
    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in corpus.index
    ]
    assert result.predicted[result.held_out & (corpus.toxic == 1)].mean() >= 0.9


def test_toxicity_false_positive_rate_is_low_with_larger_training_set(spark, data_root):
    scores = (
        jobs.toxicity_scores(spark, str(data_root / "sf0.1"))
        .where("held_out")
        .toPandas()
    )
    labels = pd.read_parquet(data_root / "sf0.1" / "labels.parquet")
    false_positive_rate, recall = scores.merge(labels).groupby("toxic").predicted.mean()
    assert false_positive_rate <= 0.01
    assert recall >= 0.9


def test_pipeline_outputs_clean_deduplicated_documents(run, corpus):
    pieces = run(corpus_pipeline.run)
    retained_docs = corpus.loc[pieces.index.unique()]
    assert not retained_docs.text.duplicated().any()
    assert ((retained_docs.quality == 0) | (retained_docs.toxic == 1)).sum() <= 2
    clean_docs = corpus[
        (corpus.quality == 1) & (corpus.toxic == 0) & (corpus.n_chars > 300)
    ]
    assert clean_docs.text.isin(retained_docs.text).mean() >= 0.97
    assert pieces.groupby("sequence_id").length.sum().max() <= 2048
    at_sign_id = Tokenizer.from_file(
        resolve_tokenizer_path(jobs.PACKING_TOKENIZER)
    ).token_to_id("@</w>")
    assert retained_docs.text.str.contains("@").any()
    assert at_sign_id not in np.frombuffer(b"".join(pieces.ids), "<u4")


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, data_root, name, rows
):
    docs = make_edge_case_documents(spark, rows)
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs, str(data_root / "sf0.001")
    )
    retained_ids = {row.doc_id for row in result_df.collect()}
    dropped_ids = {"quality_rules": {3, 7, 12}, "simhash_near_dedup": {3, 7, 9}}.get(
        name, set()
    )
    assert not retained_ids & dropped_ids
    if name != "quality_rules":
        assert retained_ids == {doc_id for doc_id, _ in rows} - dropped_ids
    if name != "best_fit_packing":
        assert result_df.dtypes == docs.dtypes


def test_masking_stage_updates_n_chars_for_masked_rows(spark):
    # The email address is synthetic.
    docs = documents(spark, [(1, "To ann@example.com"), (2, None)]).withColumn(
        "n_chars", F.lit(18)
    )
    masked_df = corpus_pipeline.mask_personal_data(spark, docs, "unused")
    assert sorted(map(tuple, masked_df.collect())) == [
        (1, "To <EMAIL>", 10),
        (2, None, 18),
    ]


def test_pipeline_returns_no_rows_for_empty_input(spark, tmp_path):
    for name, schema in (
        ("documents", jobs.DOCUMENTS_SCHEMA),
        ("labels", jobs.LABELS_SCHEMA),
    ):
        frame(spark, [], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

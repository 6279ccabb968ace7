"""Predefined jobs over the ``documents``, ``labels`` and ``embeddings`` tables in a data directory.

Large outputs, such as token ids, are reported as checksums so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm import (
    byte_quality,
    packing,
    pii,
    quality,
    sharding,
    simhash,
    toxicity,
    whitening,
)
from wakeline.llm.piece_codec import load_bpe_model, with_round_trip
from wakeline.llm.token_counts import WordPieces, with_token_counts
from wakeline.llm.token_files import write_token_files
from wakeline.llm.tokenizer import resolve_tokenizer_path
from wakeline.scaling.workspace import new_folder

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

PIECE_MODEL = "piece_bpe_32k.model"
FILE_TOKENIZER = "byte_bpe_50k.json"
FILE_END_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 0
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
N_SHARDS = 24
ROW_OVERHEAD_BYTES = 8
N_COMPONENTS = 4


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document corpus."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality and toxicity labels, which cover a subset of the documents."""
    return spark.read.schema(LABELS_SCHEMA).parquet(f"{data_dir}/labels.parquet")


def is_held_out() -> Column:
    """Return a predicate for the one third of ids held out to evaluate the toxicity model."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Fit the quality model on the labelled documents in ``data_dir``."""
    return quality.fit_quality_model(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the labelled documents in ``data_dir`` that are not held out."""
    labels = read_labels(spark, data_dir).where(~is_held_out())
    return toxicity.fit_toxicity_model(read_documents(spark, data_dir), labels)


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit a training sequence, and add token id checksums."""
    pieces = packing.tokenize_and_split(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and greedily matched word pieces in each document."""
    vocabulary = WordPieces.load(resolve_tokenizer_path(PIECE_MODEL))
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return with_token_counts(docs, vocabulary).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, probability of good quality, and keep/drop decision."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return quality.with_quality(docs, quality_model(spark, data_dir)).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_documents(spark, data_dir)
    groups = simhash.find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to seekable token files and read it back."""
    files = write_token_files(
        read_documents(spark, data_dir),
        new_folder(spark, "tokens"),
        resolve_tokenizer_path(FILE_TOKENIZER),
        FILE_END_ID,
    )
    return files.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and then decode each document with a SentencePiece model."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return with_round_trip(
        docs, load_bpe_model(resolve_tokenizer_path(PIECE_MODEL))
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return each piece's position."""
    return packing.pack(training_pieces(read_documents(spark, data_dir)).drop("ids"))


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards with equal row counts, clustered by language, source and size.

    Identical texts with the same metadata are placed next to each other to improve compression.
    """
    text = F.coalesce("text", F.lit(""))
    doc_metadata = read_documents(spark, data_dir).select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length(text).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    sharded = sharding.assign_shards(
        doc_metadata,
        ["lang", "source", "size"],
        N_SHARDS,
        ties=["text_crc32", "doc_id"],
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest of the unobfuscated ones."""

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(plain_spans, lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("bigint").alias(f"n_{kind}")

    plain_spans = F.filter("spans", lambda span: span["plain"])
    return pii.with_pii_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *map(count_spans, pii.KINDS),
        F.sha2(serialize_spans(plain_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return toxicity.with_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten each valid embedding, returning a row with fit metrics for each of the top 4 components.

    ``deviation`` is null if it overflows 64 bits, which takes about ten million distinct vectors.
    """
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", "embedding"
    )
    model = whitening.fit_whitening(vectors, N_COMPONENTS)
    whitened = whitening.with_whitened(vectors, model)
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        F.col("deviation").try_cast("bigint").alias("deviation"),
        F.col("col").alias("whitened"),
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        F.lit(model.identity_error).alias("identity_error"),
    )


def byte_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with the byte-level classifier, holding out one fifth from training."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    network = byte_quality.fit_byte_classifier(
        docs, read_labels(spark, data_dir).where(~held_out)
    )
    scored = byte_quality.with_byte_quality(docs, network)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")

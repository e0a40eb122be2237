"""Corpus jobs over a directory containing ``documents``, ``labels`` and ``embeddings`` tables.

Each job is a function of ``(spark, data_dir)``. It runs one operator over a whole table and returns
a report in which long values, such as texts and token ids, are replaced by digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import bpe, jaccard, language, licenses, packing, quality, top_k
from tablewright.llm.secret_scan import BASE_RULES, SecretLedger
from tablewright.llm.substring_dedup import remove_repeated_spans
from tablewright.llm.vocabulary import Vocabulary, get_tokenizer_path
from tablewright.sources.filesystem import literal_path
from tablewright.sources.scratch import new_scratch_folder
from tablewright.sources.warehouse import Warehouse

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(literal_path(f"{data_dir}/{name}.parquet"))


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch folder for a job that needs a new ledger."""
    return Warehouse(spark, new_scratch_folder(spark, "warehouse").path)


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document repeats from earlier documents and hash the remaining text."""
    deduplicated = remove_repeated_spans(read_table(spark, data_dir), keep=["doc_id"])
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")
    )
    digest = F.sha2(F.coalesce(normalized_text, F.lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document and their spans."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir), keep=["doc_id"])
    return scanned.select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_matches"),
        F.array_join(F.array_sort(F.array_distinct("licenses.license")), ",").alias(
            "licenses"
        ),
        F.array_max("licenses.containment").alias("containment"),
        _format_spans(F.col("licenses"), "license").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics and whether it passes the rule and model filters."""
    docs = read_table(spark, data_dir)
    model = quality.train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return quality.score_quality(docs, model, keep=["doc_id"])


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a third ``held_out`` from training for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, data_dir).withColumn("held_out", held_out)
    dictionaries = language.train_dictionaries(docs.filter("NOT held_out"))
    return language.identify_languages(docs, dictionaries, keep=["doc_id", "held_out"])


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word-BPE token count and digests of its token ids and decoded text."""
    vocabulary = Vocabulary(get_tokenizer_path(WORD_TOKENIZER))
    return bpe.round_trip(
        read_table(spark, data_dir), vocabulary, keep=["doc_id"]
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the training sequence and offset assigned to each document chunk."""
    return build_packing_plan(read_table(spark, data_dir))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign chunks of ``docs`` to 2048-token sequences, with a checksum of each chunk's ids."""
    chunks = packing.chunk_documents(
        docs, Vocabulary(get_tokenizer_path(BYTE_TOKENIZER))
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of every fiftieth embedding, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize(F.col("embedding")).alias("vector")
    )
    return top_k.top_k(vectors.filter("vec_id % 50 = 0"), vectors)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of the base rule findings."""
    scanned = SecretLedger(create_warehouse(spark)).scan(
        read_table(spark, data_dir), keep=["doc_id"]
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(_format_spans(filter_findings(*base_kinds), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("findings"), "kind").alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near duplicates into components identified by their smallest document id."""
    return jaccard.find_similarity_components(read_table(spark, data_dir))


def _format_spans(spans: Column, label_field: str) -> Column:
    parts = F.transform(
        spans,
        lambda span: F.concat_ws(":", span[label_field], span["start"], span["end"]),
    )
    return F.array_join(parts, ",")

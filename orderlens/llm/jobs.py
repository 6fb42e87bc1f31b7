"""The operators of this package over the tables of a folder.

Each function takes a session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``embeddings.parquet`` and ``pages.parquet``. All but the
filter audit return a row for every row of their table. Long results (token ids,
texts) are given as checksums, so that a run can be compared with another
without storing them.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import bpe, filter_audit, langid, licenses, packing, quality, sharding, simhash, toxicity, vector_codes, vectors, warc
from orderlens.session import checkpointed, fresh_dir

SHARDS = 40
TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def _fold(doc_id: str, folds: int) -> Column:
    """A fixed fold of each id, by the CRC-32 of its digits."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    pieces = packing.pack(_table(spark, root, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of each document, in 40 shards of near-equal bytes (16 bytes of overhead for each document)."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    sizes = _table(spark, root, "documents").select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(sizes, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return vectors.near_duplicates(_table(spark, root, "embeddings"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    found = licenses.scan_licenses(_table(spark, root, "documents"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"), F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labels; the rest is held out."""
    held_out = _fold("doc_id", 5) == 0
    scored = toxicity.score_toxicity(_table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over 4-word shingles differ in at most 4 bits."""
    groups = simhash.near_duplicates(_table(spark, root, "documents"), shingle=4, radius=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of each document and the text they decode to, as SHA-256 digests."""
    encoded = bpe.encode(_table(spark, root, "documents").select("doc_id", "text"), tokenizer_file(), decoded="decoded")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def graded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Expected quality grade of each document, and whether it likely reaches the highest grade."""
    graded = quality.grade_quality(_table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "labels"))
    return graded.select("doc_id", "expected_grade", "wanted_probability", (F.col("wanted_probability") >= 0.5).alias("kept"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learned from three quarters of them; the rest is held out."""
    held_out = _fold("doc_id", 4) == 2
    documents = _table(spark, root, "documents").select("doc_id", "text", "lang")
    tagged = langid.identify_language(documents.select("doc_id", "text"), langid.learn_profiles(documents.filter(~held_out)))
    return tagged.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove in each language under all 120 orders of applying them.

    The filters are A (short), B (repetitive), C (shouting), D (symbols) and E (copy).
    """
    marked = filter_audit.mark_failures(_table(spark, root, "documents").select("doc_id", "text", "lang"))
    rated = _table(spark, root, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    filters = dict(zip("ABCDE", map(F.col, filter_audit.FAILURES), strict=True))
    found = filter_audit.audit_filters(marked.join(rated, "doc_id", "left"), filters, F.coalesce("lang", F.lit("")),
                                       {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})
    return found.select("part", F.array_join("filter_order", "").alias("filter_order"), "step", "kept", "removed", "redundant", "unique_fails",
                        "good_lost", "toxic_lost", "shapley")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to compressed WARC archives in the shared work folder, and list the records read back."""
    pages, folder = _table(spark, root, "pages"), fresh_dir(spark, "archives")
    warc.write_archives(pages, folder)
    own = pages.schema["page_id"].dataType
    return warc.read_archives(spark, folder, payloads=False).select(
        F.col("page_id").cast(own).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(own).alias("refers_to"))


def coded_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding as 16 codes of one byte, its error, and the error of all with its label."""
    vectors = _table(spark, root, "embeddings").select("vec_id", "embedding", "label")
    books = vector_codes.learn_codebooks(vectors)
    coded = vector_codes.encode(vectors, books).transform(checkpointed)
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda n: F.lower(F.lpad(F.hex(n), 2, "0"))), "")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))

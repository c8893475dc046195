"""Training-data jobs over a folder of tables: each reads its table, applies one operator and gives a digest."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm import alignment, bpe, language, lines, packing, pii, secret_scan, simhash, vector_codes, vectors, web_text
from airlens.llm.tables import read, stored


def _vocabulary(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text they decode to.

    ``tokenizers`` is the folder of vocabulary files, by default the one that
    TOKENIZER_DIR names.
    """
    found = bpe.encode_decode(read(spark, tables_dir, "documents"), _vocabulary("word_bpe_49k.json", tokenizers))
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens: where each piece lies, and a checksum of its ids."""
    return packing.pack(read(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.json", tokenizers)).drop("ids")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the strict spans, and all spans."""
    found = pii.personal_data(read(spark, tables_dir, "documents"))

    def listed(spans: str) -> Column:
        kind = F.array(*map(F.lit, pii.KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kind, s["kind"]), s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == pii.KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, ("email", "ip", "card", "phone")), F.sha2(listed("base"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents after fuzzy line deduplication: one line of each group of similar lines stays in the corpus."""
    return lines.drop_repeated_lines(read(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    found = language.identify(docs.select("doc_id", "text"), language.learn(docs))
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every one whose vec_id is divisible by 20."""
    return vectors.nearest(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings with equal labels and a cosine of 0.98 or more, and which ones stay."""
    found = vectors.near_duplicates(read(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    return web_text.extract(read(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by basic kind, a digest of their spans, and the spans of all rules."""
    found = secret_scan.find_secrets(read(spark, tables_dir, "documents"))
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def listed(spans: str | Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id", *map(number, kinds), F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans")
    )


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its links are in all of them."""
    pieces = _vocabulary("piece_bpe_32k.model", tokenizers)
    found = alignment.align(read(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.json", tokenizers), pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    groups = F.when(F.col("groups") == "", 0).otherwise(F.octet_length("pairs") / 8).cast("bigint")
    kept = stored(
        found.select("doc_id", "n_a", "n_b", groups.alias("n_groups"), digest.alias("groups_sha256"), "pairs"), "aligned"
    )
    scored = alignment.score_links(kept, pieces)
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def compressed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A four-byte code for every embedding, with its error and that of all embeddings with its label."""
    coded, codebooks = vector_codes.encode_vectors(read(spark, tables_dir, "embeddings"))
    found = vector_codes.add_label_errors(stored(coded, "codes"))
    digest = F.lit(vector_codes.codebook_digest(codebooks)).alias("codebooks_sha256")
    return found.select("vec_id", "code", "error", "label_error", digest)

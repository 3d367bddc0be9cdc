"""The training-data jobs over the stored tables; each takes a session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerflow.llm import lexical, licenses, mixing, negatives, packing, pieces, private_data, secrets, simhash, spherical, token_counts, topk, toxicity
from sellerflow.llm.batches import tokenizer_file
from sellerflow.sources.tables import read_table


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; a third of the documents never teaches the model."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    scored = toxicity.score_texts(docs, toxicity.train(docs, read_table(spark, folder, "labels"), ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate documents: each one's fingerprint and the smallest doc_id of its group."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors most alike to every fiftieth one, by inner product in steps of 1/256."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", topk.whole_steps(F.col("embedding")).alias("vector"))
    return topk.top_k(vectors, vectors.where("vec_id % 50 = 0"))


def token_totals(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How many unigram tokens each document has."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizers))


def piece_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Each document's SentencePiece ids and the text decoded from them, as counts and digests."""
    encoded = pieces.encode_texts(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizers))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def listed(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The credentials in each document: counts, all places, and a digest of the basic kinds' places."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    return found.select(
        "doc_id",
        *[count_of("secrets", kind) for kind in secrets.BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def private_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in each document: counts, all places, and a digest of the basic kinds' places."""
    found = private_data.find_private_data(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*private_data.BASE_KINDS))
    return found.select(
        "doc_id",
        *[count_of("spans", kind) for kind in private_data.BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings: links, group, and whether the vector is its group's first."""
    found = spherical.near_vectors(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licences each document names, with the number and place of the fixed phrases."""
    found = licenses.find_licenses(read_table(spark, folder, "documents"))
    phrases = F.filter("notices", lambda n: n["phrase"])
    starts = F.transform(phrases, lambda n: n["start"])
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["confidence"])), F.lit(0.0)).alias("score"),
    )


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as token pieces placed in sequences of 4096."""
    definition = tokenizer_file("word_bpe_49k.json", tokenizers).decode()
    return packing.pack_texts(read_table(spark, folder, "documents"), definition)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix takes whose sources weigh 1, 2 and 3 in turn."""
    docs = read_table(spark, folder, "documents")
    return mixing.mix(docs, mixing.cycled_weights(docs, (1, 2, 3)))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return lexical.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth embedding, those of other labels that come close to its best positives.

    Every seventh embedding counts as mislabelled and gets the next label, so that labels and
    vectors disagree as they do in practice.
    """
    vectors = read_table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = vectors.select("vec_id", label.alias("label"), topk.whole_steps(F.col("embedding")).alias("vector"))
    return negatives.hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))

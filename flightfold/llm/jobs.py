"""The corpus operators applied to whole tables, each as ``f(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightfold.llm import bpe, chat, exact, language, lines, packing, quality, resampling, similar, token_files, toxicity, vectors
from flightfold.llm.common import read_table
from flightfold.llm.tokens import tokenizer_file
from flightfold.session import run_dir

WORD_TOKENIZER, BYTE_RANKS, PIECES = "word_bpe_49k.json", "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
CUT = 0.3


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents in windows of 2048 tokens: where each piece lies and the checksum of its ids."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file(WORD_TOKENIZER))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of 5-word shingles are at least 80 % alike."""
    return similar.similar_documents(read_table(spark, tables_dir, "documents"))


def byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE of all documents and back: token counts and digests of the ids and of the decoded text."""
    decoded = bpe.round_trip(read_table(spark, tables_dir, "documents"), tokenizer_file(BYTE_RANKS))
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the one that stays of each group of equal texts."""
    with exact.new_index(spark) as index:
        return index.add(read_table(spark, tables_dir, "documents")).select(
            "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written to token files and read back: where each begins, its length and its checksum."""
    path = run_dir(spark, "token-files")
    token_files.tokenize_to_files(read_table(spark, tables_dir, "documents"), tokenizer_file(WORD_TOKENIZER), path)
    contents = token_files.read_token_files(spark, path)
    return token_files.with_starts(contents.select("doc_id", "file", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.93."""
    return vectors.similar_vectors(read_table(spark, tables_dir, "embeddings"))


def fold(doc_id: Column | str, folds: int) -> Column:
    """The part of the labelled data that a document belongs to."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled_documents(docs: DataFrame, tables_dir: str, label: str, learned: Column) -> DataFrame:
    """(doc_id, text, ``label``) of the documents with a label of their own that ``learned`` selects.

    The labels, in hash order and no more than the classifiers' samples take, are broadcast.
    """
    labels = read_table(docs.sparkSession, tables_dir, "labels").where(F.col(label).isin(0, 1) & learned)
    labels = labels.groupBy("doc_id").agg(F.max(label).alias(label)).orderBy(F.xxhash64("doc_id"), "doc_id") \
        .limit(toxicity.TAUGHT_BY + toxicity.CALIBRATED_BY)
    return docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")


def _judged(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Quality scores of all documents, learned from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents") if docs is None else docs
    model = quality.learn(labelled_documents(docs, tables_dir, "quality", fold("doc_id", 5) != 0))
    return _judged(quality.score_quality(docs, model), fold("doc_id", 5) == 0)


def document_toxicity(spark: SparkSession, tables_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Toxicity scores of all documents, learned from three quarters of the labels."""
    docs = read_table(spark, tables_dir, "documents") if docs is None else docs
    model = toxicity.learn(labelled_documents(docs, tables_dir, "toxic", fold("doc_id", 4) != 2))
    return _judged(toxicity.score_toxicity(docs, model), fold("doc_id", 4) == 2)


def select_documents(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``chosen``; a null doc_id matches a null one."""
    ids = chosen.select(F.col("doc_id").alias("chosen_id")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["chosen_id"]), "left_semi")


def rotated_dialogues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations from every speaker's perspective."""
    return chat.rotate_perspectives(read_table(spark, tables_dir, "conversations"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document has."""
    return lines.remove_repeated_passages(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all documents, learned from four fifths of those whose language is known."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.learn(docs.where(fold("doc_id", 5) != 0), tokenizer_file(PIECES))
    return language.predict_language(docs, model).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their likeness to the benchmark's texts, and the rank of the twentieth that is drawn by it."""
    return resampling.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))

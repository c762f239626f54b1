"""Token files: documents as frequency-ranked ids in a byte-aligned code of variable length.

Ids are replaced by their rank in the corpus, so the commonest 256 take one byte and nearly
all others two. A document has two streams: control bytes with the lengths of four ids
each, two bits per id, and the data bytes. The files are Parquet, one row per document in
ascending order of doc_id across files, so that any of Spark's file systems can hold them;
the ranking lies beside them. numpy decodes a stream with a table of the 256 control bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightfold.llm.common import by_batch, materialize
from flightfold.llm.tokens import token_ids

#: A file holds about so many documents.
FILE_DOCUMENTS = 5000
#: The byte lengths of four ids by control byte.
LENGTHS = np.stack([(np.arange(256) >> shift & 3) + 1 for shift in (0, 2, 4, 6)], 1)


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """(control, data) of unsigned 32-bit integers."""
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    padded[:len(ranks)] = extra
    control = padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)
    used = np.arange(4) <= extra[:, None]
    return control.sum(1, dtype=np.uint8).tobytes(), ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    out = np.zeros((count, 4), np.uint8)
    out[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()


def rank_ids(tokens: DataFrame) -> DataFrame:
    """(id, rank): the ids that occur in ``tokens``, the commonest first; at most one row per vocabulary entry."""
    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                found = np.bincount(np.frombuffer(b"".join(batch.column(0)[start:start + 500].to_pylist()), "<u4"))
                if len(found) > len(total):
                    total = np.concatenate([total, np.zeros(len(found) - len(total), np.int64)])
                total[:len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["id", "n"])

    counts = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return counts.select("id", (F.row_number().over(Window.orderBy(F.desc("n"), "id")) - 1).alias("rank"))


def write_token_files(tokens: DataFrame, path: str) -> None:
    """Write ``tokens`` (doc_id, ids), a finished table, to the new folder ``path``."""
    ranking = rank_ids(tokens).toPandas()  # bounded by the vocabulary
    tokens.sparkSession.createDataFrame(ranking, "id long, rank long").coalesce(1).write.parquet(f"{path}/ranking")
    rank_of = np.zeros(int(ranking["id"].max()) + 1 if len(ranking) else 1, np.uint32)
    rank_of[ranking["id"].to_numpy(int)] = ranking["rank"].to_numpy(int)

    # The files' ranges come from the ids alone; repartitionByRange would pack all documents twice to find them.
    files = 1 + tokens.count() // FILE_DOCUMENTS
    last = np.array(tokens.approxQuantile("doc_id", [i / files for i in range(1, files)], 0.1 / files) if files > 1 else [])

    def run(batch):
        ids = [np.frombuffer(x.as_py(), "<u4") for x in batch.column(1)]
        control, data = zip(*(pack_ranks(rank_of[x]) for x in ids))
        file = np.searchsorted(last, batch.column(0).fill_null(np.iinfo(np.int64).min).to_numpy())
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(map(len, ids), pa.int64()), pa.array(control, pa.binary()), pa.array(data, pa.binary()), pa.array(file, pa.int32())],
            ["doc_id", "n_tokens", "control", "data", "file"])

    packed = tokens.select("doc_id", "ids").mapInArrow(by_batch(run), "doc_id long, n_tokens long, control binary, data binary, file int")
    packed.repartitionById(files, "file").sortWithinPartitions("doc_id", F.crc32("data")).write.parquet(f"{path}/documents")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, file, n_tokens, ids) from the files in ``path``; ids as little-endian unsigned 32-bit integers."""
    ranking = spark.read.parquet(f"{path}/ranking").orderBy("rank").toPandas()
    id_of = ranking["id"].to_numpy("u4")

    def run(batch):
        ids = [id_of[unpack_ranks(control.as_py(), data.as_py(), n.as_py())].tobytes()
               for n, control, data in zip(*batch.columns[2:])]
        return pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(ids, pa.binary())], ["doc_id", "file", "n_tokens", "ids"])

    return spark.read.parquet(f"{path}/documents").select("doc_id", "file", "n_tokens", "control", "data") \
        .mapInArrow(by_batch(run), "doc_id long, file int, n_tokens long, ids binary")


def with_starts(described: DataFrame) -> DataFrame:
    """Add ``start``, the ids of all documents before, to rows (doc_id, file, n_tokens, ids_crc32) of token files."""
    described = materialize(described, "described")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = described.groupBy("file").agg(F.sum("n_tokens").alias("all")).select(
        "file", F.coalesce(F.sum("all").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("file").orderBy("doc_id", "ids_crc32", "n_tokens").rowsBetween(Window.unboundedPreceding, -1)
    return described.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(files, "file") \
        .select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def tokenize_to_files(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Encode ``docs`` (doc_id, text) with the ``tokenizers`` file ``tokenizer`` and write token files to ``path``."""
    write_token_files(materialize(token_ids(docs, tokenizer), "tokens"), path)

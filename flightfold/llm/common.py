"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightfold.session import run_dir

#: A key with at least this share of all rows is handled apart; so there are at most HOT_KEYS of them.
HOT_KEYS = 256


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work folder and read it back.

    Later steps then read finished files: lost executors cost no recomputation, and
    columns that a step does not need are never read.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, name)}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Steps:
    """The tables that one run of an operator writes between its steps; each can be deleted once no later step reads it."""

    def __init__(self, spark: SparkSession):
        self.spark, self.paths = spark, {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = run_dir(self.spark, name)
        df.write.option("compression", "zstd").parquet(f"{path}/rows")
        table = self.spark.read.schema(df.schema).parquet(f"{path}/rows")
        self.paths[id(table)] = table, path
        return table

    def delete(self, *tables: DataFrame | None) -> None:
        """Delete tables of this run; others are left alone."""
        for table in tables:
            own = self.paths.pop(id(table), None)
            if own:
                folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(own[1])
                folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` is called so."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def join_by_key(rows: DataFrame, stats: DataFrame, key: str, total: int, size: str = "group_size") -> DataFrame:
    """Inner join of ``rows`` with one row of ``stats`` per key, for keys that may hold most rows.

    ``stats[size]`` counts the rows of a key. Keys with over 1/HOT_KEYS of all ``total``
    rows number at most HOT_KEYS, so those are broadcast and their rows stay where they
    are; all others are joined by a shuffle, in which no key is large.
    """
    is_hot = F.col(size) * HOT_KEYS > total
    hot = F.broadcast(stats.where(is_hot))
    rest = rows.join(hot.select(key), key, "left_anti").join(stats.where(~is_hot), key)
    return rows.join(hot, key).unionByName(rest)


def by_batch(function: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable[[Iterator], Iterator]:
    """A ``mapInArrow`` function that applies ``function`` to every batch."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield function(batch)
    return run


def in_groups(texts: list, most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` with about ``most`` characters each; a longer text is a range of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


class SoleCache:
    """A process keeps the contents of one cache only, that used last.

    Spark's Python workers go on from one operator to the next, whose caches would add up.
    """

    used_last: SoleCache | None = None

    def forget(self) -> None:
        raise NotImplementedError

    def forget_others(self) -> None:
        if SoleCache.used_last is not self:
            if SoleCache.used_last:
                SoleCache.used_last.forget()
            SoleCache.used_last = self


class WordCache(SoleCache):
    """Remembers ``compute(word)`` for words seen lately, in bounded memory.

    ``compute`` gets a list of new words and returns their values in order, never None.
    When ``limit`` words are held, the current generation becomes the old one; words
    looked up again move to the new generation, the others go with the next change.
    Words longer than LONGEST are computed anew each time, so no entry is large.
    """

    LONGEST = 64

    def __init__(self, compute: Callable[[list], list], limit: int = 200_000):
        self.compute, self.limit, self.new, self.old = compute, limit, {}, {}

    def forget(self) -> None:
        self.new, self.old = {}, {}

    def look_up(self, words: list) -> list:
        self.forget_others()
        if len(words) <= self.limit:
            return self._look_up(words)
        return [value for start in range(0, len(words), self.limit) for value in self._look_up(words[start:start + self.limit])]

    def _look_up(self, words: list) -> list:
        values = [*map(self.new.get, words)]
        unknown = [i for i, value in enumerate(values) if value is None]
        if unknown:
            fresh = {}
            for word in {words[i] for i in unknown}:
                fresh[word] = self.old.get(word)
            missing = [word for word, value in fresh.items() if value is None]
            fresh.update(zip(missing, self.compute(missing)))
            for i in unknown:
                values[i] = fresh[words[i]]
            fresh = {word: value for word, value in fresh.items() if len(word) <= self.LONGEST}
            if len(self.new) + len(fresh) > self.limit:
                self.old, self.new = self.new, {}
            self.new.update(fresh)
        return values


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node id reachable over ``edges`` (a, b), itself included.

    Every round each node takes the smallest label among its neighbours and then the
    label of that label, until no label changes. Edges are read in both directions;
    the minimum is taken before the shuffle, so a node with very many edges is cheap.
    """
    spark = nodes.sparkSession
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).toDF("a", "b").distinct(), "edges")
    labels = materialize(both.select(F.col("a").alias("node")).distinct()
                         .withColumn("label", F.col("node")), "labels")
    while True:
        nearest = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        step = labels.join(nearest, labels.node == nearest.a).select("node", "label", F.least("label", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("label").alias("beyond"))
        after = materialize(step.join(jump, "next", "left").select(
            "node", F.least("next", F.coalesce("beyond", "next")).alias("label"), F.col("label").alias("before")), "labels")
        labels = after.select("node", "label")
        if after.where("label <> before").isEmpty():
            break
    return nodes.join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("component"))

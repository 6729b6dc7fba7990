"""Remove lines that many documents share, keeping each in one of them.

Lines are compared by key: the line without white space at its ends, A-Z in
lower case.  A key of at least ``min_chars`` code points that stands in at
least ``min_docs`` documents loses all its lines, except in the document with
the largest id that holds it.

Levelled runs.  Documents are taken in batches from the largest ids down, and
what earlier batches held is kept as runs: tables of key hashes, bucketed and
sorted by hash, with each key's number of documents and largest id.  A new
batch is merge-anti-joined with the runs: keys they already show in enough
documents are settled, as are the documents that keep them, and only the others
are added as a new run.  Whenever a level holds ``RUNS_A_LEVEL`` runs they are
compacted into one run of the next level, so there are never many to join.  A
last compaction gives all repeated keys.

Scale.  Texts are read once for their lines and shuffled once to take lines out;
all else moves 128-bit hashes.  A line that a third of all documents hold is
counted before it is shuffled and is salted when it is joined back.

Odd rows.  A NULL or empty text is one empty line.  Rows that repeat a
``doc_id`` are one document: it counts once, and each of its rows keeps or
loses its lines alike.  All rows without an id are one document below all
others.  An empty table gives an empty result.  Other columns pass through;
``n_lines`` and ``n_dropped`` replace columns of these names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.llm.frames import settled
from cellflow.session import new_work_dir

MIN_CHARS = 20
MIN_DOCS = 3
BATCHES = 8
RUNS_A_LEVEL = 4
SALTS = 8
WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HASH = ["h1", "h2"]

#: The digest report of :func:`without_repeated_lines` in DuckDB's SQL, over a table ``documents``.
REPEATED_LINES_SQL = """
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines),
repeated AS (
  SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
judged AS (SELECT keyed.*, keeper IS NOT NULL AND doc_id <> keeper AS dropped FROM keyed LEFT JOIN repeated USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
  sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def line_key(line: Column) -> Column:
    """``line`` without outer white space, A-Z in lower case and all else as it is."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """The hash of every long enough line: doc_id, version (of its text), place, h1 and h2."""
    lines = docs.select("doc_id", "version", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    keys = lines.select("doc_id", "version", "place", line_key(F.col("line")).alias("key"))
    return keys.where(F.char_length("key") >= min_chars).select(
        "doc_id", "version", "place", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("second"), "key").alias("h2")
    )


class LineRuns:
    """What the batches so far held, as runs on levels; each run's keys are unique."""

    def __init__(self, spark: SparkSession, min_docs: int):
        self.spark, self.min_docs = spark, min_docs
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def _write(self, rows: DataFrame) -> str:
        path = new_work_dir(self.spark, "line-run")
        rows.write.bucketBy(self.buckets, *HASH).sortBy(*HASH).option("path", path).saveAsTable(self._table(path))
        return path

    @staticmethod
    def _table(run: str) -> str:
        return run.rsplit("/", 1)[1].replace("-", "_")

    def _merged(self, runs: list[str]) -> DataFrame:
        # Read as plain files: a union of bucketed tables can be grouped without bringing equal keys together.
        rows = self.spark.read.schema(self.spark.table(self._table(runs[0])).schema).parquet(*runs)
        return rows.groupBy(*HASH).agg(F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch of documents whose ids are below those of all batches before."""
        new = lines.select(*HASH, "doc_id").distinct()
        new = new.groupBy(*HASH).agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("keeper"))
        for run in sum(self.levels, []):
            new = new.join(self.spark.table(self._table(run)).where(F.col("n_docs") >= self.min_docs), HASH, "left_anti")
        self.levels[0].append(self._write(new))
        for level, runs in enumerate(self.levels):
            if len(runs) >= RUNS_A_LEVEL:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._write(self._merged(runs)))
                self._forget(level)

    def _forget(self, level: int) -> None:
        for run in self.levels[level]:
            self.spark.sql(f"DROP TABLE {self._table(run)}")  # the name only; its files stay in the work folder
        self.levels[level] = []

    def repeated(self) -> DataFrame:
        """All keys in at least ``min_docs`` documents, and the id of the one that keeps them."""
        found = settled(self._merged(sum(self.levels, [])).where(F.col("n_docs") >= self.min_docs), "repeated-lines")
        for level in range(len(self.levels)):
            self._forget(level)
        return found.select(*HASH, "keeper")


def in_batches(lines: DataFrame, docs: DataFrame) -> list[DataFrame]:
    """``lines`` cut at quantiles of ``doc_id``, the largest ids first and missing ones last."""
    shares = [i / BATCHES for i in range(BATCHES - 1, 0, -1)]
    cuts = docs.agg(F.percentile_approx("doc_id", shares)).first()[0]  # BATCHES - 1 numbers
    if not cuts:
        return [lines]
    batch = F.coalesce(*[F.when(F.col("doc_id") > cut, i) for i, cut in enumerate(cuts)], F.lit(len(cuts)))
    path = new_work_dir(lines.sparkSession, "line-batches")
    lines.withColumn("batch", batch).write.partitionBy("batch").parquet(path)
    rows = lines.sparkSession.read.schema(lines.withColumn("batch", batch).schema).parquet(path)
    return [rows.where(F.col("batch") == i).drop("batch") for i in range(BATCHES)]


def dropped_places(batches: list[DataFrame], repeated: DataFrame) -> DataFrame:
    """Per document and version of its text, the places of the lines it loses, in order."""
    salted = repeated.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    lines = reduce(DataFrame.unionAll, batches).withColumn("salt", F.pmod(F.xxhash64("doc_id", "version"), F.lit(SALTS)).cast("int"))
    lost = lines.join(salted, [*HASH, "salt"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    return lost.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("place")).alias("lost"))


def without_places(text: Column, lost: Column) -> Column:
    """``text`` without its lines at the ascending places ``lost``, by the stretches between them."""

    def kept(lines: Column) -> Column:
        def stretch(i: Column) -> Column:
            start = F.coalesce(F.get(lost, i - 1) + 1, F.lit(0))
            return F.slice(lines, start + 1, F.coalesce(F.get(lost, i), F.size(lines)) - start)

        return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(lost)), stretch)), "\n")

    # As a lambda's argument the text is split once, not once for each stretch.
    return F.transform(F.array(F.split(text, "\n")), kept)[0]


def without_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``, and with n_lines (before) and n_dropped."""
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    versions = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    batches = in_batches(hashed_lines(versions, min_chars), docs)
    runs = LineRuns(docs.sparkSession, min_docs)
    for batch in batches:
        runs.add(batch)
    lost = dropped_places(batches, runs.repeated()).alias("found")
    text, places = F.col("docs.text"), F.col("found.lost")
    same = F.col("docs.doc_id").eqNullSafe(F.col("found.doc_id")) & (F.xxhash64(text) == F.col("found.version"))
    own = [F.col(f"docs.`{c}`") for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    return docs.alias("docs").join(lost, same, "left").select(
        *own,
        F.when(places.isNull(), text).otherwise(without_places(text, places)).alias("text"),
        F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.size(places), F.lit(0)).cast("long").alias("n_dropped"),
    )

"""Document fingerprints: Merkle trees over sections, paragraphs and passages.

A text is cut into sections (at blank lines), paragraphs (lines) and passages
(sentences, or parts of up to ``PASSAGE`` code points).  A paragraph is
hashed, a section is the hash of its paragraphs' hashes, and the root that of
its sections', all with 128 bits.  Equal roots mean equal texts; where roots
differ, following the differing branches leads to the sections and paragraphs
that were edited.  Short hashes of passages tell how alike two texts are.

The fingerprint is one string: the root, then each section as
``hash{paragraph,paragraph}``, each paragraph as ``hash(passage.passage)``,
with the first ``SHOWN`` digits of their hashes.

Everything here is Spark SQL: a text's tree takes one pass over its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PASSAGE = 32
SHOWN = 16
#: A passage with the marks that end it, or marks alone; together they cover a whole line.
_PASSAGES = rf"[^.!?]{{1,{PASSAGE}}}+[.!?]*+|[.!?]++"


def _short(value: Column) -> Column:
    return F.substring(F.lpad(F.lower(F.hex(F.xxhash64(value))), 16, "0"), 9, 8)


def _parent(children: Column) -> Column:
    """The hash of the hashes of ``children``."""
    return F.md5(F.array_join(F.transform(children, lambda x: x["hash"]), "").cast("binary"))


def _node(hash_: Column, left: str, inside: Column, right: str) -> Column:
    shown = F.concat(F.substring(hash_, 1, SHOWN), F.lit(left), inside, F.lit(right))
    return F.struct(hash_.alias("hash"), shown.alias("shown"))


def _joined(children: Column, mark: str) -> Column:
    return F.array_join(F.transform(children, lambda x: x["shown"]), mark)


def fingerprint(text: Column) -> Column:
    """The Merkle tree of ``text`` as a string; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def paragraph(line: Column) -> Column:
        inside = F.array_join(F.transform(F.regexp_extract_all(line, F.lit(_PASSAGES), F.lit(0)), _short), ".")
        return _node(F.md5(line.cast("binary")), "(", inside, ")")

    # Each level is an array of its own, so that its children are hashed once.
    sections = F.transform(F.split(text, "\n\n", -1), lambda part: F.transform(F.split(part, "\n", -1), paragraph))
    sections = F.transform(sections, lambda lines: _node(_parent(lines), "{", _joined(lines, ","), "}"))
    tree = F.transform(F.array(sections), lambda parts: F.concat(_parent(parts), F.lit(":"), _joined(parts, ";")))
    return F.get(tree, F.lit(0))


def passages(tree: Column) -> Column:
    """The distinct passage hashes of a fingerprint."""
    inner = F.regexp_replace(tree, rf"^[0-9a-f]*:|[0-9a-f]{{{SHOWN}}}[({{]|[)}};,]+", ".")
    return F.array_remove(F.array_distinct(F.split(inner, r"\.+")), "")


def likeness(a: Column, b: Column) -> Column:
    """Shared passages of two fingerprints, from 0 (none) to 1 (equal texts)."""
    x, y = passages(a), passages(b)
    total = F.size(x) + F.size(y)
    shared = 2.0 * F.size(F.array_intersect(x, y)) / F.greatest(total, F.lit(1))
    return F.when(F.substring(a, 1, 32) == F.substring(b, 1, 32), F.lit(1.0)).otherwise(shared)


def edited_paragraphs(a: Column, b: Column) -> Column:
    """Places (section, paragraph; from 0) at which fingerprint ``b`` differs from ``a``.

    Equal roots give an empty array, and equal sections are not looked into.
    """
    x, y = (F.split(F.substring(t, 34, F.length(t)), ";", -1) for t in (a, b))

    def lines(s: Column) -> Column:
        return F.split(F.regexp_replace(F.coalesce(s, F.lit("")), r"^[0-9a-f]*\{|\}$", ""), ",", -1)

    def differing(i: Column) -> Column:
        p, q = lines(F.get(x, i)), lines(F.get(y, i))
        places = F.filter(F.sequence(F.lit(0), F.greatest(F.size(p), F.size(q)) - 1), lambda j: ~F.get(p, j).eqNullSafe(F.get(q, j)))
        places = F.transform(places, lambda j: F.struct(i.alias("section"), j.alias("paragraph")))
        return F.when(F.get(x, i).eqNullSafe(F.get(y, i)), F.slice(places, 1, 0)).otherwise(places)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.greatest(F.size(x), F.size(y)) - 1), differing))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Each row of ``docs`` with ``next_<column>`` of the next row by descending doc_id.

    The first row follows the last one.  Rows without a doc_id come last, and
    rows that share one are ordered by ``columns``.

    Rows are dealt into ranges of doc_id, one per shuffle partition, and each
    range also gets a copy of the row that follows it, so no task sees more
    than its range.
    """
    at = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = [i / parts for i in range(1, parts)] or [0.5]
    bounds = docs.select(at.alias("_at")).agg(F.percentile_approx("_at", cuts, 100 * parts)).first()[0]
    bounds = sorted(set(bounds or []))
    part = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]).cast("array<bigint>"), lambda b: b < F.col("_at")))
    rows = docs.withColumn("_at", at).withColumn("_part", part)
    tops = sorted((r["_part"], r["top"]) for r in rows.select("_part", "_at").groupBy("_part").agg(F.max("_at").alias("top")).collect())
    follows = [(top, tops[(i + 1) % len(tops)][0]) for i, (_, top) in enumerate(tops)]
    copies = docs.sparkSession.createDataFrame(follows, "_at long, _also int")  # at most one row per partition
    rows = rows.join(F.broadcast(copies), "_at", "left")
    home = F.struct(F.col("_part").alias("part"), F.lit(False).alias("copy"))
    also = F.struct(F.col("_also").alias("part"), F.lit(True).alias("copy"))
    rows = rows.withColumn("_to", F.explode(F.when(F.col("_also").isNull(), F.array(home)).otherwise(F.array(home, also))))
    order = Window.partitionBy("_to.part").orderBy("_to.copy", F.desc("_at"), *columns)
    out = rows.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns]).where("NOT _to.copy")
    return out.select(*docs.columns, *[f"next_{c}" for c in columns])


def edited_copies(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text, of an edited copy of it, and their likeness.

    The edited copy ends with the start of the next document (by descending
    doc_id) in place of its own last third.  One row per row of ``docs``
    (doc_id, text); NULL texts count as empty.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = with_next(texts.withColumn("fingerprint", fingerprint(F.col("text"))), ["text", "fingerprint"])
    n = F.length("text")
    cut = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - cut), F.substring(F.col("next_text"), F.lit(1), cut))
    out = texts.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint", "next_fingerprint")
    out = out.withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    return out.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )

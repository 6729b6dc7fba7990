"""Repeated lines against a plain Python version and the reference SQL, on texts made up here."""

import random
import re

import duckdb
import pytest
from sqlcheck import diff

from cellflow.llm import line_runs, queries

SHAPE = "doc_id long, text string, n_lines string, version string"


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), re.sub(r"\A[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\Z", "", line))


def brute_force(rows):
    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders.setdefault(key(line), set()).add(-1 if i is None else i)
    found = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 3 or max(holders[key(x)]) == (-1 if i is None else i)]
        found.append((str(i), "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    shared = [f"Shared line number {i} of all these texts" for i in range(40)] + ["ÄÖÜ Straße und noch viel mehr É", "too short", ""]
    rows = []
    for i in range(200):
        lines = [rng.choice(shared) if rng.random() < 0.4 else f"a line that only text {i} holds, {j}" for j in range(rng.randrange(12))]
        lines = [rng.choice([x, x.upper() if x.isascii() else x, f" \t{x}\r"]) for x in lines]
        rows.append((i * 7, "\n".join(lines + ["LICENSE: a line in a third of all texts"] * (i % 3 == 0))))
    rows += [rows[5], rows[5], (35, rows[8][1]), (None, rows[6][1]), (None, rows[9][1]), (9000, None), (9001, ""), (9002, "\n\n")]
    return rows + [(-5, "\n".join(["LICENSE: a line in a third of all texts", "x"] * 20_000))]


def test_kept_lines_equal_the_plain_version(spark, rows):
    table = spark.createDataFrame([(*r, "own", "column") for r in rows], SHAPE).repartition(5)
    got = line_runs.without_repeated_lines(table)
    assert sorted(got.columns) == ["doc_id", "n_dropped", "n_lines", "text", "version"]
    assert sorted((str(r.doc_id), r.text, r.n_lines, r.n_dropped) for r in got.collect()) == brute_force(rows)


def test_empty_table_and_missing_ids(spark):
    table = spark.createDataFrame([(None, "the same line in two of these texts")] * 4, "doc_id long, text string")
    assert {(r.n_lines, r.n_dropped) for r in line_runs.without_repeated_lines(table).collect()} == {(1, 0)}
    assert line_runs.without_repeated_lines(table.limit(0)).count() == 0


def test_report_equals_the_reference_sql(spark, data_root):
    folder = f"{data_root}/sf0.01"
    sql = line_runs.REPEATED_LINES_SQL.replace("FROM documents", f"FROM '{folder}/documents.parquet'")
    expected = duckdb.sql(sql).fetchall()
    got = queries.repeated_lines(spark, folder)
    assert got.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"]
    assert not diff(got.collect(), expected)

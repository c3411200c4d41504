"""Dropping repeated lines against a plain count of all lines."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from watchmetrics.llm import repeated_lines
from watchmetrics.llm.queries import texts_without_repeated_lines

LETTERS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, least=3):
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LETTERS)
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= 20:
                holders[key(line)].add(doc)
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(holders[key(x)]) < least or doc == max(holders[key(x)])]
        yield doc, len(lines), len(lines) - len(kept), sha256("\n".join(kept).encode()).hexdigest()


def made_up_rows():
    draw = random.Random(3)
    lines = [f"made-up line number {k} of the test" for k in range(40)] + ["short", "", "ÄÖÜ äöü ÄÖÜ äöü é ÄÖ", "a line that everyone has here"]
    shown = lambda line: draw.choice([line, line.upper(), f"  {line}\t", line + "\r"])
    rows = [(doc, "\n".join([shown(draw.choice(lines)) for _ in range(draw.randrange(9))] + ["A line that everyone has here"]))
            for doc in range(300)]
    return rows + [(5, rows[5][1]), (5, "another text of five\na line that everyone has here"), (None, rows[7][1]), (400, None), (401, ""), (402, "\n\n")]


@pytest.mark.parametrize("partitions", [1, 37])
def test_lines_equal_a_plain_count(spark, workdir, partitions):
    rows = made_up_rows()
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = texts_without_repeated_lines(spark, workdir)
        assert found.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"]
        assert Counter(map(tuple, found.collect())) == Counter(expected(rows))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("least", [2, 3, 4])
def test_a_line_may_span_many_tasks(least):
    """The verdicts of tasks that each hold a few rows settle every line."""
    draw = random.Random(least)
    rows = sorted({(draw.choice("aaab"), "", draw.randrange(9), 0, place) for place in range(80)}, key=lambda r: (r[0], -r[2], r[4]))
    for size in (1, 3, 10, 80):
        told = [t for k in range(0, len(rows), size) for t in repeated_lines.judged(rows[k:k + size], least)]
        docs = defaultdict(set)
        for r in told:
            if r[-1] == repeated_lines.WITNESS:
                docs[r[0]].add(r[2])
        lost = {r[:-1] for r in told if r[-1] == repeated_lines.LOST} | {
            r[:-1] for r in told if r[-1] == repeated_lines.OPEN and len(docs[r[0]]) >= least and r[2] != max(docs[r[0]])}
        holders = {line: {r[2] for r in rows if r[0] == line} for line in "ab"}
        assert lost == {r for r in rows if len(holders[r[0]]) >= least and r[2] != max(holders[r[0]])}


def test_empty_table_and_other_columns(spark):
    docs = spark.createDataFrame([(1, "a", 7)], "doc_id long, text string, place long")
    assert repeated_lines.without_repeated_lines(docs.limit(0)).collect() == []
    assert repeated_lines.without_repeated_lines(docs).select("doc_id", "place", "text").collect() == [(1, 7, "a")]

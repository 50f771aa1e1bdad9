"""Classes of near copies that are no neighbours by id. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pyarrow as pa
from pyspark.sql import functions as F

from quarry.llm import edit_classes, edit_fingerprint
from quarry.session import passing_dir


def test_classes_of_edited_copies(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(500)]
    base = [" ".join(rng.choices(words, k=300)) for _ in range(20)]
    rows = []
    for i in range(100):  # copies of a text are 20 ids apart
        text = list(base[i % 20])
        for _ in range(i // 20 * 2):
            text[rng.randrange(len(text))] = rng.choice(["", "x", "yz"])
        rows.append((i, "".join(text)))
    rows += [(100, ""), (101, None), (102, base[3]), (103, base[4][: len(base[4]) // 2])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = edit_classes.with_classes(edit_fingerprint.edit_probe(table), table).collect()
    assert {r.doc_id: (r.class_id, r.class_size) for r in found} == {
        **{i: (i % 20, 5 + (i % 20 == 3)) for i in range(100)}, 100: (100, 1), 101: (101, 1), 102: (3, 6), 103: (103, 1)}


def test_edits_between_common_runs():
    """Against the full table of edit distances, on random texts that are made up for the test."""
    def table(a, b):
        row = list(range(len(b) + 1))
        for i, c in enumerate(a, 1):
            corner, row[0] = row[0], i
            for j, d in enumerate(b, 1):
                corner, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, corner + (c != d))
        return row[-1]

    rng = random.Random(1)
    for _ in range(200):
        text = "".join(rng.choices(rng.choice(["ab", "abcdefghijklmnop "]), k=rng.randrange(120)))
        other = list(text)
        for _ in range(rng.randrange(6)):
            if other:
                other[rng.randrange(len(other))] = rng.choice(["", "x", "yz"])
        other = "".join(other)
        apart = table(text, other)
        assert edit_classes.distance(text, other) == apart
        assert not any(edit_classes.near(text, other, most) for most in range(apart))
        assert edit_classes.near(text, other, len(text) + len(other))


def test_long_texts_are_walked_a_few_at_a_time(monkeypatch):
    monkeypatch.setattr(edit_fingerprint, "PIECE", 100)
    texts = ["a" * 60] * 5 + ["b" * 350] + ["", "c"] * 10
    batch = pa.RecordBatch.from_pydict({"text": texts})
    found = [p.column("text").to_pylist() for p in edit_fingerprint.pieces(batch)]
    assert sum(found, []) == texts
    assert all(sum(map(len, p[:-1])) <= 100 for p in found)


def test_passing_tables_are_removed(spark):
    with passing_dir(spark, "test") as folder:
        spark.range(3).write.parquet(f"{folder}/rows")
        place = folder.removeprefix("file:")
        assert os.path.isdir(place)
    assert not os.path.exists(place)


def test_texts_that_only_begin_alike_stay_in_their_blocks(spark, monkeypatch):
    monkeypatch.setattr(edit_classes, "BLOCK", 8)
    rng = random.Random(8)
    start = "".join(rng.choices("abcdefgh ", k=500))
    texts = [start + "".join(rng.choices(rng.sample("abcdefghijklmnopqrstuvwxyz", 9), k=1500)) for _ in range(30)]
    texts.append(texts[4][:1000] + "xyz" + texts[4][1010:])
    rows = [(i, 0, i, 31, len(t), p, edit_fingerprint.grams(t, 2, edit_fingerprint.PAIR_BINS).astype("<u2").tobytes())
            for i, (t, p) in enumerate(zip(texts, edit_fingerprint.fingerprints(texts), strict=True))]
    table = spark.createDataFrame(rows, "set_key long, bucket long, root long, n long, n_chars long, fingerprint string, pairs binary")
    pairs = edit_classes.block_pairs(table.select("set_key", "bucket", "root", "n"), table, 5).collect()
    assert [(r.a, r.b) for r in pairs] == [(4, 30)]


def test_slices_of_ids_keep_all_rows_in_order(spark):
    ids = [*range(50), 7, 7, None, None]
    parts = edit_fingerprint.id_slices(spark.createDataFrame([(i,) for i in ids], "id long"))
    found = [[r.id for r in p.orderBy(F.desc_nulls_last("id")).collect()] for p in parts]
    assert len(found) == edit_fingerprint.SLICES and all(found)
    assert sum(found, []) == [*sorted(ids[:-2], reverse=True), None, None]

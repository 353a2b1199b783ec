"""Whitened vectors against NumPy on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from marketlens.llm import whitening
from marketlens.llm.whitening import whiten, whitening_report

SCHEMA = "vec_id long, embedding array<double>, whitened string, _index int"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "own", 1) for i, v in rows], SCHEMA)


def expected(rows, components):
    x = np.array(rows)
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    order = np.argsort(-values)[:components]
    deviation = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    return centred @ directions[:, order] / np.sqrt(values[order]), values[order] / values.sum(), deviation


def test_equals_numpy_also_with_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 16)
    draw = np.random.default_rng(3)
    good = np.floor(1e5 + 300 * draw.normal(size=(90, 5)) @ draw.normal(size=(5, 5))).tolist()
    good[7] = good[8]
    odd = [(500, None), (501, []), (502, [1.0, None, 0.0, 0.0, 0.0]), (503, [float("nan")] * 5), (504, [float("-inf")] + [0.0] * 4)]
    # ids repeat and one is missing; their rows stay apart
    ids = [None if k == 3 else k // 2 for k in range(90)]
    got = whitening_report(vectors(spark, list(zip(ids, good)) + odd), components=3).collect()
    projections, explained, deviation = expected(good, 3)
    assert len(got) == 270 and {r.n for r in got} == {90} and got[0].identity_error < 1e-9
    for k in range(3):
        rows = [r for r in got if r.component == k + 1]
        assert rows[0].explained == pytest.approx(explained[k])
        by_size = sorted((r.deviation, abs(r.whitened)) for r in rows)
        assert [d for d, _ in by_size] == sorted(deviation)
        assert [w for _, w in by_size] == pytest.approx([w for _, w in sorted(zip(deviation, np.abs(projections[:, k])))], abs=1e-9)


def test_signs_are_the_same_for_all_rows(spark):
    found = whiten(spark.createDataFrame([(k, [float(k), 0.0]) for k in range(5)], "id long, v array<double>"), "v")
    along = [r.whitened[0] for r in found.rows.orderBy("id").collect()]
    assert len(found.explained) == 1 and np.allclose(np.abs(np.diff(along)), 1 / np.sqrt(2)) and len(set(np.sign(np.diff(along)))) == 1


def test_nothing_to_whiten(spark):
    assert whitening_report(vectors(spark, [])).count() == 0
    assert whitening_report(vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    with pytest.raises(ValueError, match="1 to 2 entries"):
        whitening_report(vectors(spark, [(1, [1.0, 2.0]), (2, [1.0])]))

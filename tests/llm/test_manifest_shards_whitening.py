"""Manifests, shards and whitening against plain Python, on small rows made up for the tests."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsemetrics.llm import merkle, sharding, whitening

DOC_SCHEMA = "doc_id long, source string, text string, leaf int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def siblings(levels, at):
    out = []
    for level in levels[:-1]:
        first = at - at % 3
        out += [level[j] for j in range(first, min(first + 3, len(level))) if j != at]
        at //= 3
    return out


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_manifest_equals_a_tree_built_in_memory(spark, monkeypatch, levels):
    """Few levels per block, so that small groups need several tiers of blocks."""
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 3**levels)
    sizes = {None: 2, "": 1, "Ä": 4, "a": 31, "b": 9, "z": 10}
    rows = [(100 * k + i, s, None if i == 1 else f"text {i}\né" * i) for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame([(*r, 0) for r in reversed(rows)], DOC_SCHEMA).repartition(5)
    found = merkle.build_manifest(docs, ["doc_id", "source", "text"], observed={"text": F.replace("text", F.lit("\n"), F.lit(""))})
    got = {
        r["doc_id"]: tuple(r)[1:]
        for r in found.select(
            "doc_id", "leaf", "subroot", "root", merkle.proof_digest("path"), merkle.fold("leaf", "path"),
            merkle.fold("observed_leaf", "path") == F.col("root"),
        ).collect()
    }
    groups = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels_of([leaf_of(r) for r in rows if r[1] == s]) for s in groups}
    top = levels_of([trees[s][-1][0] for s in groups])
    root = top[-1][0]
    for k, s in enumerate(groups):
        for i, row in enumerate(r for r in rows if r[1] == s):
            proof = sha(*siblings(trees[s], i), *siblings(top, k))
            assert got[row[0]] == (leaf_of(row), trees[s][-1][0], root, proof, root, "\n" not in (row[2] or ""))
    assert len(got) == len(rows)


def test_manifest_of_odd_tables(spark):
    def manifest(rows):
        found = merkle.build_manifest(spark.createDataFrame(rows, DOC_SCHEMA), ["doc_id", "text"])
        return found.select("*", merkle.fold("leaf", "path").alias("folded")).collect()

    assert manifest([]) == []
    alone = manifest([(None, None, None, None)])[0]
    assert alone["leaf"] == alone["subroot"] == alone["root"] == sha("-", "-") and alone["path"] == []
    repeated = manifest([(1, "a", "x" * 100_000, 0)] * 5 + [(None, "a", "", 0)])
    assert len(repeated) == 6 and {r["folded"] for r in repeated} == {repeated[0]["root"]}


def shards(spark, sizes_and_keys, n=4):
    rows = [(i, s, k, "old") for i, (s, k) in enumerate(sizes_and_keys)]
    df = spark.createDataFrame(rows, "id long, size long, k long, shard string").repartition(3)
    return sharding.shard_by_size(df, n, F.col("k")).toPandas()


def check_shards(out, n=4):
    for _, part in out.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    total = out["size"].sum()
    by_shard = out.groupby("shard")["size"].sum().reindex(range(n), fill_value=0)
    assert (by_shard - total / n).abs().max() <= max(out["size"].max(), total / n * sharding.LARGE_KEY)


def test_shards_are_even_and_keep_keys_together(spark):
    pick = np.random.default_rng(5)
    rows = [(int(s), int(k)) for s, k in zip(pick.pareto(1.5, 2000) * 20 + 16, pick.integers(-(2**62), 2**62, 700)[pick.integers(0, 700, 2000)])]
    out = shards(spark, rows)
    assert len(out) == 2000 and out["id"].is_unique
    check_shards(out)
    of_key = out.groupby("k").agg(bytes=("size", "sum"), shards=("shard", "nunique"))
    assert (of_key["shards"][of_key["bytes"] <= out["size"].sum() / 4 * sharding.LARGE_KEY] == 1).all()
    spans = out.groupby("shard")["k"].agg(["min", "max"])
    assert (spans["max"].iloc[:-1].to_numpy() <= spans["min"].iloc[1:].to_numpy()).all()


def test_a_key_of_most_rows_is_subdivided(spark):
    out = shards(spark, [(20, 7)] * 3000 + [(20, k) for k in range(1000)])
    check_shards(out)
    assert out[out["k"] == 7]["shard"].nunique() >= 3


def test_shards_of_odd_tables(spark):
    assert len(shards(spark, [])) == 0
    out = shards(spark, [(None, None), (0, 1), (5, None)])
    assert len(out) == 3 and out["shard"].between(0, 3).all()


def test_cross_products_are_exact():
    pick = np.random.default_rng(3)
    for low, high in ((-5, 90), (0, 1), (-(2**51), 2**51)):
        x = pick.integers(low, high, (131, 6))
        x[:, 2] = 7
        assert (whitening.cross_products(x) == x.astype(object).T @ x.astype(object)).all()


def test_whitening_equals_numpy(spark):
    pick = np.random.default_rng(4)
    x = pick.standard_normal((400, 5)) @ pick.standard_normal((5, 5))
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [math.nan] * 5, [math.inf] * 5, [1.0, 2.0], [1e300] * 5]
    rows = [(i, v.tolist(), 0.0) for i, v in enumerate(x)] + [(1000 + i, v, 0.0) for i, v in enumerate(odd)]
    out = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened double").repartition(7), 3)
    frame = out.toPandas()
    assert sorted(frame["vec_id"].unique()) == list(range(400)) and len(frame) == 1200
    grid = np.floor(x * 64).astype(int)
    deviation = ((400 * grid - grid.sum(axis=0)) ** 2).sum(axis=1)
    assert (frame["deviation"] == deviation[frame["vec_id"]]).all() and (frame["n"] == 400).all()
    centred = grid - grid.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / 400)
    want = (centred @ axes / np.sqrt(variances))[:, ::-1][:, :3]
    got = frame.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-9)
    assert np.allclose(got.T @ got / 400, np.eye(3), atol=1e-9)
    assert np.allclose(frame["explained"][:3], variances[::-1][:3] / variances.sum())
    assert frame["identity_error"].max() < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])], [(1, [1.0, 2.0])] * 3, [(1, None)]])
def test_vectors_without_variance_have_no_components(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect() == []

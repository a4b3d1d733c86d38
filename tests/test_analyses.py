"""Incident analyses without an exact SQL statement: approximate counts against exact ones,
identities that every draw must satisfy, AUCs against a brute-force pair count, and resumable
tuning that does not redo finished trials."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import incidents
from tests.compare import duck


def _pair_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_approximate_feature_counts_close_to_exact(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    got = {r.location: r.approx_features for r in incidents.location_feature_count_approx(spark, root).collect()}
    exact = duck(root, "SELECT i.location, count(DISTINCT l.log_feature) AS n FROM incident_logs l "
                       "JOIN incidents i ON i.id = l.id GROUP BY i.location")
    assert set(got) == set(exact.location)
    for loc, n in zip(exact.location, exact.n):
        assert abs(got[loc] - n) <= 0.05 * n


def test_bootstrap_agrees_with_explicit_resampling(spark, data_dir):
    rng = np.random.default_rng(5)
    values = rng.gamma(2.0, 1.0, 2000)
    scores = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "id long, score double")
    draws = incidents.bootstrap_draws(scores, "id", "score", draws=300)
    found = {r["part"]: r for r in incidents.stability_report(draws).collect()}
    plain = {"drawn": [], "rest": [], "gap": []}
    for _ in range(3000):
        taken = rng.integers(0, 2000, 600)
        rest = np.delete(values, taken)
        plain["drawn"].append(values[taken].mean()), plain["rest"].append(rest.mean())
        plain["gap"].append(abs(values[taken].mean() - rest.mean()))
    for part, means in plain.items():
        assert found[part]["draws"] == 300
        assert abs(found[part]["mean"] - np.mean(means)) < 0.3 * np.std(means)
        assert 0.8 < found[part]["deviation"] / np.std(means) < 1.2
        assert abs(found[part]["high"] - np.quantile(means, 0.95)) < 0.6 * np.std(means)
    sizes = draws.select("n_drawn", "n_rest").toPandas()
    assert abs(sizes.n_drawn.mean() - 600) < 10 and abs(sizes.n_rest.mean() - 2000 * np.exp(-0.3)) < 10
    assert {r["part"] for r in incidents.metric_stability(spark, f"{data_dir}/odd", draws=20).collect()} == set(plain)


def test_subset_scores_equal_models_fitted_one_by_one(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    lab, cells = incidents.incident_code_cells(spark, root)
    found = incidents.feature_subset_search(spark, root, top=20, subsets=6, size=8).collect()
    assert [r["rank"] for r in found] == list(range(1, 7)) and all(len(set(r["features"])) == 8 for r in found)
    y = {r.id: r.y for r in lab.collect()}
    value = {(r.id, r.f): int(np.floor(np.log2(r.v + 1))) for r in cells.collect()}
    split = {r.id: r.split for r in incidents.exact_holdout(lab.select("id"), "id").collect()}
    train, valid = ([i for i in y if split[i] == part] for part in ("train", "valid"))
    for row in found:
        score = dict.fromkeys(valid, 0.0)
        for f in row["features"]:
            bins = {value.get((i, f), -1) for i in train} | {-1}
            share = {(b, c): (sum(value.get((i, f), -1) == b for i in train if y[i] == c) + 1) / (sum(y[i] == c for i in train) + len(bins))
                     for b in bins for c in (0, 1)}
            for i in valid:
                b = value.get((i, f), -1)
                score[i] += np.log(share[b, 1] / share[b, 0]) if b in bins else 0.0
        rounded = [round(score[i], 9) for i in valid]
        assert abs(row["auc"] - _pair_auc(rounded, [y[i] for i in valid])) < 0.01
    kept = [set(r["features"]) for r in found if r["kept"]]
    assert all(len(a & b) <= 0.7 * len(a | b) for i, a in enumerate(kept) for b in kept[:i])


def test_scores_of_all_subsets_are_made_where_the_row_is(spark):
    rows = spark.createDataFrame([(i, i % 2) for i in range(6)], "id long, y int")
    cells = spark.createDataFrame([(1, "a", 1), (2, "a", 3), (2, "b", 1), (3, "c", 1)], "id long, f string, v long")
    weights = spark.createDataFrame([("a", -1, 0.5), ("a", 1, 2.0), ("b", -1, 0.25), ("b", 1, -1.0)], "f string, bin int, weight double")
    members = spark.createDataFrame([(0, "a"), (0, "b"), (7, "b")], "subset int, f string")
    found = incidents.subset_scores(rows, cells, weights, members)
    assert {(r["id"], r["subset"]): r["score"] for r in found.collect()} == {
        **{(i, 0): 0.75 for i in (0, 3, 4, 5)}, **{(i, 7): 0.25 for i in (0, 1, 3, 4, 5)}, (1, 0): 2.25, (2, 0): -1.0, (2, 7): -1.0}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "subset" not in "".join(line for line in plan.splitlines() if "Exchange" in line)


def test_interaction_gain_matches_brute_force(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    table, best = incidents.incident_code_values(spark, root, 6)
    local = table.toPandas()
    out = incidents.feature_interaction_gain(spark, root, top=6).toPandas()
    assert (out.gain > 0).all()
    assert (out.auc >= out.best_member_auc).all()
    for _, row in out.head(5).iterrows():
        cols = row.combination.split(" - ")
        value = local[cols[0]].astype(float)
        for c in cols[1:]:
            value = value - local[c].astype(float)
        auc = _pair_auc(value.tolist(), local.y.tolist())
        assert np.isclose(max(auc, 1 - auc), row.auc)


def test_pair_of_features_that_say_nothing_alone(spark):
    rows = [(i, *v) for i, v in enumerate([(5, 4, 1), (3, 2, 1), (1, 0, 1), (4, 5, 0), (2, 3, 0), (0, 1, 0), (3, 3, 0), (0, 0, 1)])]
    lab = spark.createDataFrame([(i, y) for i, _, _, y in rows], "id long, y int")
    cells = spark.createDataFrame([(i, f, v) for i, p, q, _ in rows for f, v in (("p", p), ("q", q)) if v], "id long, f string, v long")
    found = incidents.pair_difference_auc(lab, cells).collect()
    auc = _pair_auc([p - q for _, p, q, _ in rows], [y for *_, y in rows])
    assert [(r.combination, r.size) for r in found] == [("p - q", 2)]
    assert np.isclose(found[0].auc, max(auc, 1 - auc)) and found[0].auc > found[0].best_member_auc + 0.2


@pytest.mark.parametrize("min_gain", [0.001, 0.02, 0.05])
def test_triples_equal_all_differences(spark, tmp_path, min_gain):
    """Made-up incidents: ten features of different frequency, some of which speak only together."""
    from itertools import combinations

    rng = np.random.default_rng(3)
    logs = (rng.random((240, 10)) < np.linspace(0.04, 0.7, 10)) * rng.integers(1, 5, (240, 10))
    severe = logs[:, 9] - logs[:, 8] - logs[:, 6] + rng.normal(0, 1.5, 240) > 0
    spark.createDataFrame([(i, "location 1", int(y)) for i, y in enumerate(severe)], "id long, location string, fault_severity int") \
        .write.parquet(f"{tmp_path}/incidents.parquet")
    spark.createDataFrame([(i, f"feature {f}", int(logs[i, f])) for i, f in np.argwhere(logs).tolist()], "id long, log_feature string, volume int") \
        .write.parquet(f"{tmp_path}/incident_logs.parquet")
    spark.createDataFrame([], "id long, event_type string").write.parquet(f"{tmp_path}/incident_events.parquet")

    def auc(value):
        won = value[severe][:, None] - value[~severe][None]
        return max(share := ((won > 0) + 0.5 * (won == 0)).mean(), 1 - share)

    alone = [auc(logs[:, f]) for f in range(10)]
    expected = {}
    for a in range(10):
        for b, c in combinations([f for f in range(10) if f != a], 2):
            found = auc(logs[:, a] - logs[:, b] - logs[:, c])
            if found - max(alone[a], alone[b], alone[c]) > min_gain + 1e-12:
                expected[f"log_{a} - log_{b} - log_{c}"] = found
    out = incidents.feature_interaction_gain(spark, str(tmp_path), min_triple_gain=min_gain).where("size = 3").collect()
    assert expected and {r.combination for r in out} == set(expected)
    assert all(np.isclose(r.auc, expected[r.combination]) for r in out)


def test_interaction_gain_covers_pairs_outside_the_best_features(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    best = set(incidents.incident_code_values(spark, root, 10)[1])
    pairs = incidents.feature_interaction_gain(spark, root).where("size = 2").collect()
    assert any(not best & set(r.combination.split(" - ")) for r in pairs)


def test_features_are_ranked_on_the_given_rows_only(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    lab, cells = incidents.incident_code_cells(spark, root)
    train = incidents.exact_holdout(lab.select("id"), "id").where("split = 'train'")
    table, best = incidents.incident_code_values(spark, root, 5, ranked_on=train)
    _, auc = incidents.code_aucs(lab.join(train, "id"), cells)
    assert best == [r.f for r in auc.orderBy(F.col("a").desc(), "f").limit(5).collect()]
    assert table.count() == lab.count()

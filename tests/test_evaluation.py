"""Held-out recall against an independent pandas computation of the same model."""

import hashlib
import math

from compare import data_dir
from twinseek.config import FEATURES, RunConfig
from twinseek.plans.campaign import DayInputs
from twinseek.plans.evaluation import seed_holdout_recall
from twinseek.sources.tables import Tables


def _held(agsid, share=0.2, seed=42):
    return int(hashlib.md5(f"{seed}:holdout:{agsid}".encode()).hexdigest()[:8], 16) < share * 2**32


def test_recall_matches_closed_form(spark):
    folder = data_dir("sf0.1")
    tables = Tables(spark, folder)
    cfg = RunConfig(day=tables.default_day(), cid=tables.default_campaign())
    inputs = DayInputs(tables, cfg.day)
    train = inputs.training_set(cfg).toPandas()
    cands = inputs.candidate_set().toPandas()
    held = set(train[(train.label == 1) & train.agsid.map(_held)].agsid)
    rows = train[~train.agsid.isin(held)]
    # Closed-form Bernoulli naive Bayes over one-hot categories (last index dropped).
    n, n1 = len(rows), int((rows.label == 1).sum())
    n0 = n - n1
    params = []
    for f in FEATURES:
        cats = rows[f].map(lambda v: str(float(v)) if isinstance(v, float) else str(int(v)))
        freq = cats.value_counts()
        order = sorted(freq.index, key=lambda c: (-freq[c], c))
        params.append((f, order, {c: (int(((cats == c) & (rows.label == 0)).sum()),
                                      int(((cats == c) & (rows.label == 1)).sum())) for c in order}))
    base = [math.log((n0 + 1) / (n + 2)), math.log((n1 + 1) / (n + 2))]
    for f, order, counts in params:
        for c in order[:-1]:
            base[0] += math.log(1 - (counts[c][0] + 1) / (n0 + 2))
            base[1] += math.log(1 - (counts[c][1] + 1) / (n1 + 2))
    known = set(rows[rows.label == 1].agsid)
    scored = []
    for _, r in cands.iterrows():
        if r.agsid in known:
            continue
        raw = list(base)
        ok = True
        for f, order, counts in params:
            v = r[f]
            c = str(float(v)) if f in ("bidnum", "sitenum") else str(int(v))
            if c not in counts:
                ok = False
                break
            if c != order[-1]:
                for k, nk in ((0, n0), (1, n1)):
                    t = (counts[c][k] + 1) / (nk + 2)
                    raw[k] += math.log(t) - math.log(1 - t)
        if ok:
            scored.append((round(1 / (1 + math.exp(raw[1] - raw[0])), 9), r.agsid))
    scored.sort()
    rank = {a: i + 1 for i, (_, a) in enumerate(scored)}
    k = 600_000
    got = seed_holdout_recall(spark, folder).collect()[0]
    assert got.heldout == len(held)
    assert got.scored == sum(1 for a in held if a in rank)
    assert got.candidates == len(scored)
    assert got.in_top_k == sum(1 for a in held if rank.get(a, k + 1) <= k)
    ranks = [rank[a] for a in held if a in rank]
    assert math.isclose(got.mean_rank_share, sum(ranks) / len(ranks) / len(scored), rel_tol=1e-9)

"""Plain pandas versions of the models, written directly from their formulas,
used as the expected answers in tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd


def effects(train: pd.DataFrame, lam: float, genre_user: str = "unshrunk") -> dict:
    """mu and the four sequential effects at ``lam`` as dicts keyed by key value."""
    t = train.copy()
    t["genres"] = t["genres"].fillna("\0null")
    mu = t["rating"].mean()

    def shrink(frame, key, resid, at=lam):
        g = frame.assign(_r=resid).groupby(key)["_r"].agg(["sum", "count"])
        return (g["sum"] / (g["count"] + at)).to_dict()

    def plain_user():
        bi0 = shrink(t, "item_id", t["rating"] - mu, 0.0)
        return shrink(t, "user_id", t["rating"] - mu - t["item_id"].map(bi0), 0.0)

    bi = shrink(t, "item_id", t["rating"] - mu)
    t["bi"] = t["item_id"].map(bi)
    bu = shrink(t, "user_id", t["rating"] - mu - t["bi"])
    t["bu"] = t["user_id"].map(bu)
    bu_for_genres = t["user_id"].map(plain_user()) if genre_user == "unshrunk" else t["bu"]
    bg = shrink(t, "genres", t["rating"] - mu - t["bi"] - bu_for_genres)
    t["bg"] = t["genres"].map(bg)
    bw = shrink(t, "week", t["rating"] - mu - t["bi"] - t["bu"] - t["bg"])
    bg = {(None if k == "\0null" else k): v for k, v in bg.items()}
    return {"mu": mu, "item": bi, "user": bu, "genres": bg, "week": bw}


def rmse(train: pd.DataFrame, holdout: pd.DataFrame, lam: float, stages: int, **options) -> float | None:
    """Holdout RMSE of the first ``stages`` effects at ``lam``; None when a row is unscored."""
    e = effects(train, lam, options.get("genre_user", "unshrunk"))
    keys = [("item", "item_id"), ("user", "user_id"), ("genres", "genres"), ("week", "week")][:stages]
    total = 0.0
    for row in holdout.itertuples(index=False):
        pred = e["mu"]
        for name, col in keys:
            value = getattr(row, col)
            if isinstance(value, float) and math.isnan(value):
                value = None
            if value not in e[name]:
                if name == "week" and options.get("unseen_week") == "zero":
                    continue
                return None
            pred += e[name][value]
        total += (pred - row.rating) ** 2
    return math.sqrt(total / len(holdout))


def quantile_breaks(values: np.ndarray) -> list[float]:
    return sorted(set(float(np.quantile(values, p, method="linear")) for p in (0, 0.25, 0.5, 0.75, 1)))


def stratum(value: float, breaks: list[float]) -> int:
    for j in range(1, len(breaks) - 1):
        if value <= breaks[j]:
            return j
    return max(len(breaks) - 1, 1)


def rating_text(r: float) -> str:
    return repr(float(r))


def sample(rows: pd.DataFrame, seed: int = 1, p: float = 0.1) -> pd.DataFrame:
    """Stratified sample by its definition: sort each stratum by md5 then text, take ceil(n p)."""
    breaks = quantile_breaks(rows["rating"].to_numpy())
    out = rows.copy()
    out["stratum"] = [stratum(v, breaks) for v in out["rating"]]
    out["_text"] = [f"{u}::{i}::{rating_text(r)}::{t}" for u, i, r, t in zip(out.user_id, out.item_id, out.rating, out.ts)]
    out["_hash"] = [hashlib.md5(f"{seed}|{x}".encode()).hexdigest() for x in out["_text"]]
    out = out.sort_values(["stratum", "_hash", "_text"], kind="stable")
    out["_pos"] = out.groupby("stratum").cumcount()
    quota = out.groupby("stratum")["_pos"].transform("size").map(lambda n: math.ceil(n * p - 1e-12))
    out["sampled"] = out["_pos"] < quota
    return out.drop(columns=["_text", "_hash", "_pos"])

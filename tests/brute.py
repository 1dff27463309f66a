"""Plain pandas/numpy versions of the series jobs, written from their definitions.

Slow and single-machine on purpose: each function walks every series with
straightforward loops, so the distributed Spark plans can be checked
against them on small inputs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

METRICS = [
    "attendances", "admissions", "long_waits", "handover_delays",
    "staff_on_duty", "wait_minutes", "within_4h_pct", "satisfaction",
]


def metric_series(panel: pd.DataFrame) -> pd.DataFrame:
    p = panel.drop_duplicates("row_id")
    out = []
    for m in METRICS:
        v = p[m].astype("float64")
        part = p.loc[p["obs_time"].notna() & v.notna(), ["dataset_id", "row_id", "row_index", "obs_time"]].copy()
        part["value"] = v[part.index]
        part["metric"] = m
        out.append(part)
    s = pd.concat(out, ignore_index=True)
    s = s.sort_values(["dataset_id", "metric", "obs_time", "row_index", "row_id"])
    s["seq"] = s.groupby(["dataset_id", "metric"]).cumcount()
    s["n"] = s.groupby(["dataset_id", "metric"])["seq"].transform("size")
    s = s.rename(columns={"obs_time": "ts"})
    return s[s["n"] >= 3].reset_index(drop=True)


def _quantile(sorted_vals: np.ndarray, p: float) -> float:
    pos = p * (len(sorted_vals) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return sorted_vals[lo] + (pos - lo) * (sorted_vals[hi] - sorted_vals[lo])


def anomalies(series: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for (d, m), g in series[series["n"] >= 5].groupby(["dataset_id", "metric"]):
        v = g["value"].to_numpy()
        mean, sigma = v.mean(), v.std()
        s = np.sort(v)
        q1, med, q3 = _quantile(s, 0.25), _quantile(s, 0.5), _quantile(s, 0.75)
        iqr = q3 - q1
        for seq, row_id, val in zip(g["seq"], g["row_id"], v):
            z = abs(val - mean) / sigma if sigma > 0 else None
            zf = z is not None and z > 2.5
            qf = val < q1 - 1.5 * iqr or val > q3 + 1.5 * iqr
            if not (zf or qf):
                continue
            both = zf and qf
            typ = "severe" if (val > q3 + 2 * iqr or val < q1 - 2 * iqr) else "moderate"
            sev = "high" if both else ("medium" if typ == "moderate" else "low")
            rows.append((d, m, seq, row_id, val, med, z, zf, qf, 0.8 if both else 0.5, typ, sev))
    cols = ["dataset_id", "metric", "seq", "row_id", "value", "expected", "z_score", "z_flag", "iqr_flag", "confidence", "type", "severity"]
    out = pd.DataFrame(rows, columns=cols)
    out = out.sort_values(["dataset_id", "metric", "confidence", "seq"], ascending=[True, True, False, True])
    out["rank"] = out.groupby(["dataset_id", "metric"]).cumcount() + 1
    return out


def trend_findings(series: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for (d, m), g in series.groupby(["dataset_id", "metric"]):
        g = g.sort_values("seq")
        v = g["value"].to_numpy()
        x = (g["ts"] - g["ts"].min()).dt.total_seconds().to_numpy()
        n = len(v)
        if np.all(v == v[0]):
            slope, r2 = 0.0, 1.0
        elif np.all(x == x[0]):
            slope, r2 = 0.0, 0.0
        else:
            xm, ym = x.mean(), v.mean()
            slope = ((x - xm) * (v - ym)).sum() / ((x - xm) ** 2).sum()
            pred = ym + slope * (x - xm)
            r2 = 1 - ((v - pred) ** 2).sum() / ((v - ym) ** 2).sum()
        sigma = v.std()
        conf = min(0.8 * r2 + 0.2 * abs(slope) / (sigma + 1e-6), 1.0)
        if n < 7:
            short = 0.0
        else:
            w, k = min(7, n // 2), min(3, n // 3)
            ma = pd.Series(v).rolling(w).mean().to_numpy()
            short = ma[-1] - ma[-k]
        first, last = v[0], v[-1]
        change = 0.0 if first == 0 else 100 * (last - first) / first
        direction = "increasing" if slope > 0 else ("decreasing" if slope < 0 else "stable")
        rows.append((d, m, n, slope, r2, direction, conf, short, change, conf > 0.6, first, last))
    return pd.DataFrame(
        rows,
        columns=["dataset_id", "metric", "n", "slope", "r_squared", "direction", "confidence", "short_term_trend", "change_pct", "reported", "first_value", "last_value"],
    )


def moving_average(series: pd.DataFrame) -> pd.DataFrame:
    out = []
    for (d, m), g in series[series["n"] >= 7].groupby(["dataset_id", "metric"]):
        g = g.sort_values("seq").copy()
        w = min(7, len(g) // 2)
        g["width"] = w
        g["moving_avg"] = g["value"].rolling(w).mean()
        out.append(g[["dataset_id", "metric", "seq", "value", "width", "moving_avg"]])
    return pd.concat(out, ignore_index=True)


def daily_resample(series: pd.DataFrame) -> pd.DataFrame:
    out = []
    for (d, m), g in series[series["n"] > 12].groupby(["dataset_id", "metric"]):
        pts = g.groupby("ts")["value"].mean().sort_index()
        t0, t1 = pts.index[0], pts.index[-1]
        grid = pd.date_range(t0, t1, freq="D")
        vals = pts.reindex(pts.index.union(grid)).ffill().reindex(grid)
        out.append(pd.DataFrame({"dataset_id": d, "metric": m, "k": np.arange(len(grid)), "grid_ts": grid, "value": vals.to_numpy()}))
    return pd.concat(out, ignore_index=True)


def seasonal_decompose(grid: pd.DataFrame) -> pd.DataFrame:
    out = []
    for (d, m), g in grid.groupby(["dataset_id", "metric"]):
        g = g.sort_values("k").copy()
        v = g["value"].to_numpy()
        n = len(v)
        p = min(30, n // 3)
        if p < 2:
            continue
        h = p // 2
        trend = np.full(n, np.nan)
        for k in range(h, n - h):
            if p % 2:
                trend[k] = v[k - h:k + h + 1].mean()
            else:
                win = v[k - h:k + h + 1]
                trend[k] = (win.sum() - 0.5 * win[0] - 0.5 * win[-1]) / p
        detr = v - trend
        means = np.array([np.nanmean(detr[i::p]) for i in range(p)])
        means -= means.mean()
        seasonal = means[np.arange(n) % p]
        g["period"] = p
        g["trend"] = trend
        g["seasonal"] = seasonal
        g["resid"] = v - trend - seasonal
        out.append(g)
    return pd.concat(out, ignore_index=True)


def seasonal_findings(parts: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for (d, m), g in parts.groupby(["dataset_id", "metric"]):
        g = g.sort_values("k")
        s, resid = g["seasonal"].to_numpy(), g["resid"].dropna().to_numpy()
        strength = 0.0 if g["value"].nunique() == 1 else s.var() / (s.var() + resid.var())
        rows.append((d, m, int(g["period"].iloc[0]), strength, s.max() - s.min(), min(1.2 * strength, 0.95)))
    return pd.DataFrame(rows, columns=["dataset_id", "metric", "period", "strength", "amplitude", "confidence"])


def change_point_scores(series: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for (d, m), g in series[series["n"] >= 10].groupby(["dataset_id", "metric"]):
        g = g.sort_values("seq")
        v = g["value"].to_numpy()
        ts = g["ts"].to_numpy()
        n = len(v)
        w = max(3, n // 10)
        for i in range(w, n - w):
            b, a = v[i - w:i], v[i:i + w]
            s = math.sqrt((b.var() + a.var()) / 2)
            if s == 0:
                continue
            mag = abs(a.mean() - b.mean())
            t = mag / (s * math.sqrt(2 / w))
            rows.append((d, m, i, ts[i], v[i], w, b.mean(), a.mean(), mag, t, min(t / 5, 0.95), t > 2))
    cols = ["dataset_id", "metric", "seq", "ts", "value", "window", "before_mean", "after_mean", "magnitude", "t_stat", "confidence", "candidate"]
    return pd.DataFrame(rows, columns=cols)


def change_points(scores: pd.DataFrame) -> pd.DataFrame:
    rows = []
    gap = pd.Timedelta(hours=120)
    for (d, m), g in scores[scores["candidate"]].groupby(["dataset_id", "metric"]):
        g = g.sort_values(["confidence", "seq"], ascending=[False, True])
        kept = []
        for rec in g.itertuples():
            if all(abs(rec.ts - k.ts) >= gap for k in kept):
                kept.append(rec)
        for r, rec in enumerate(kept[:5], start=1):
            rows.append((d, m, r, rec.seq, rec.confidence, len(kept)))
    return pd.DataFrame(rows, columns=["dataset_id", "metric", "rank", "seq", "confidence", "total_kept"])


def rate_limit(events: pd.DataFrame, limits: dict[str, int]) -> pd.DataFrame:
    ev = events.drop_duplicates("event_id")
    ev = ev[ev["kind"].isin(["request", "upload", "analysis_started"])]
    rows = []
    for (c, r), g in ev.groupby(["client_id", "route"]):
        g = g.sort_values(["ts", "event_id"])
        admitted: list = []
        lim = limits.get(c, 60)
        for rec in g.itertuples():
            inw = sum(1 for t in admitted if rec.ts - pd.Timedelta(seconds=60) <= t <= rec.ts)
            ok = lim <= 0 or inw < lim
            if ok:
                admitted.append(rec.ts)
            rows.append((rec.event_id, inw, ok))
    return pd.DataFrame(rows, columns=["event_id", "in_window", "admitted"])


def quota_check(events: pd.DataFrame, clients: pd.DataFrame, admitted: dict[int, bool]) -> pd.DataFrame:
    defaults = {"viewer": (10000, 104857600, 100), "analyst": (50000, 524288000, 1000), "admin": (200000, 2147483648, 5000)}
    lim = {}
    for rec in clients.itertuples():
        role = rec.role if rec.role in ("admin", "analyst") else "viewer"
        d = defaults[role]
        lim[rec.client_id] = (
            d[0] if pd.isna(rec.daily_requests_limit) else int(rec.daily_requests_limit),
            d[1] if pd.isna(rec.daily_upload_bytes_limit) else int(rec.daily_upload_bytes_limit),
            d[2] if pd.isna(rec.daily_analysis_jobs_limit) else int(rec.daily_analysis_jobs_limit),
        )
    ev = events.drop_duplicates("event_id")
    ev = ev[ev["kind"].isin(["request", "upload", "analysis_started"])].copy()
    ev["usage_date"] = ev["ts"].dt.date
    rows = []
    for (c, day), g in ev.groupby(["client_id", "usage_date"]):
        req_l, byte_l, job_l = lim.get(c, defaults["viewer"])
        used_bytes = used_jobs = 0
        for n, rec in enumerate(g.sort_values(["ts", "event_id"]).itertuples()):
            ok_req = n < req_l
            elig = admitted[rec.event_id] and ok_req
            bu = ju = None
            if rec.kind == "upload":
                b = 0 if pd.isna(rec.bytes) else int(rec.bytes)
                bu = used_bytes
                acc = elig and used_bytes + b <= byte_l
                if acc:
                    used_bytes += max(b, 0)
            elif rec.kind == "analysis_started":
                ju = used_jobs
                acc = elig and used_jobs < job_l
                if acc:
                    used_jobs += 1
            else:
                acc = elig
            rows.append((rec.event_id, c, day, rec.kind, n, ok_req, bu, ju, acc))
    return pd.DataFrame(rows, columns=["event_id", "client_id", "usage_date", "kind", "requests_used", "request_ok", "bytes_used", "jobs_used", "accepted"])

"""Plain-Python versions of the text rules, written for clarity rather than speed."""

from __future__ import annotations

import math
import re

import pandas as pd


def read(base: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{base}/{name}.parquet")


def words(base: str) -> set[str]:
    out = set()
    for line in read(base, "dictionary")["line"]:
        line = line.strip(" \t\r\n\f\v")
        if line:
            out.add(re.split(r"\s+", line)[0])
    return out


def tokenize(text, dictionary: set[str]) -> list[str]:
    if text is None:
        return []
    longest = max((len(w) for w in dictionary), default=0)
    out, i = [], 0
    while i < len(text):
        hit = None
        for n in range(min(longest, len(text) - i), 0, -1):
            if text[i:i + n] in dictionary:
                hit = n
                break
        if hit:
            out.append(text[i:i + hit])
            i += hit
        elif text[i].isascii() and text[i].isalnum():
            j = i
            while j < len(text) and text[j].isascii() and text[j].isalnum():
                j += 1
            out.append(text[i:j])
            i = j
        elif "一" <= text[i] <= "龥":
            out.append(text[i])
            i += 1
        else:
            i += 1
    return out


def catalog(base: str) -> pd.DataFrame:
    s = read(base, "songs").sort_values("song_ord")
    return s[s.song_mid.notna()].drop_duplicates("song_mid", keep="first")


def idf_table(base: str, dictionary: set[str]) -> dict[str, float]:
    cat = catalog(base)
    n = len(cat)
    df: dict[str, int] = {}
    for tags in cat["tags"]:
        for t in set(tokenize(tags, dictionary)):
            df[t] = df.get(t, 0) + 1
    return {t: math.log((n + 1) / (d + 1)) for t, d in df.items()}


def median(values: list[float]) -> float:
    v = sorted(values)
    m = len(v)
    return (v[(m - 1) // 2] + v[m // 2]) / 2


def ranked(tokens: list[str], idf: dict[str, float], med: float) -> list[str]:
    kept = [t for t in tokens if len(t) >= 2]
    if not kept:
        return []
    rows = []
    for t in dict.fromkeys(kept):
        tf = kept.count(t) / len(kept)
        rows.append((-round(tf * idf.get(t, med), 6), tokens.index(t), t))
    return [t for _, _, t in sorted(rows)]


def answers(base: str) -> dict[int, str]:
    c = read(base, "completions")
    c = c.assign(isnull=c.answer.isna()).sort_values(["request_id", "isnull", "created_at", "answer"])
    first = c.drop_duplicates("request_id", keep="first")
    return {int(r.request_id): r.answer for r in first.itertuples() if r.answer is not None}


def valid_vec(factors, bias) -> bool:
    if factors is None or bias is None or (isinstance(bias, float) and math.isnan(bias)):
        return False
    vals = list(factors)
    return len(vals) == 10 and all(v is not None and not math.isnan(v) for v in vals)


def factor_map(base: str, name: str, key: str) -> dict:
    out = {}
    for r in read(base, name).itertuples():
        if valid_vec(r.factors, r.bias):
            out[getattr(r, key)] = (list(r.factors), r.bias)
    return out


def score(u, v) -> float:
    s = 0.0
    for a, b in zip(u[0], v[0]):
        s += a * b
    return s + u[1] + v[1]


def blacklists(base: str) -> dict[int, set[str]]:
    out = {}
    for r in read(base, "users").itertuples():
        if r.blacklist is not None and r.user_id is not None and not pd.isna(r.user_id):
            out[int(r.user_id)] = {p for p in r.blacklist.split(",") if p != ""}
    return out


def seen(base: str) -> set[tuple[int, str]]:
    i = read(base, "interactions")
    i = i[i.user_id.notna() & i.song_mid.notna()]
    return set(zip(i.user_id.astype(int), i.song_mid))


def tag_count(tags, keywords) -> int:
    kws = [k for k in keywords if k]
    if not kws:
        return 0
    pattern = re.compile("|".join(re.escape(k) for k in kws), re.IGNORECASE)
    return len(pattern.findall(tags or ""))

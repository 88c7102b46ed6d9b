"""Plain-Python versions of the raw-text and linear jobs, giving the expected results in tests."""

from __future__ import annotations

import csv
import hashlib
import re

import numpy as np
import pandas as pd

from tabreg.schema import (
    LABEL_POSITION,
    LINEAR_FEATURE_POSITIONS,
    NUMERIC_POSITIONS,
    SNAPSHOT_HEADER,
    SNAPSHOT_NAMES,
)

DECIMAL = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def lines(tables_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{tables_dir}/snapshot_lines.parquet")


def strip_cr(text: str) -> str:
    return text[:-1] if text.endswith("\r") else text


def fields(text: str) -> list[str]:
    return next(csv.reader([text])) if text != "" else [""]


def is_blank(text: str) -> bool:
    return text.strip() == ""


def records(tables_dir: str) -> list[tuple[str, int, list[str]]]:
    out = []
    for r in lines(tables_dir).itertuples(index=False):
        t = strip_cr(r.line)
        if is_blank(t):
            continue
        f = fields(t)
        if len(f) == 58 and f[0] != "parcelid":
            out.append((r.file_name, int(r.line_no), f))
    return out


def number(text: str | None) -> float | None:
    if text is None:
        return None
    t = text.strip()
    return float(t) if DECIMAL.match(t) else None


def points(tables_dir: str) -> list[tuple[str, int, str, list[float], float, list[str]]]:
    out = []
    for name, no, f in records(tables_dir):
        x = [number(f[p]) for p in LINEAR_FEATURE_POSITIONS]
        y = number(f[LABEL_POSITION])
        if y is None or any(v is None for v in x):
            continue
        out.append((name, no, f[0].strip(), x, y, f))
    return out


def unit_hash(salt: str, key: str) -> float:
    return int(hashlib.md5(f"{salt}{key}".encode()).hexdigest()[:8], 16) / 2**32


def lstsq(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(x, y, rcond=None)[0]


def validation(tables_dir: str) -> dict[str, dict[str, int]]:
    out: dict[str, dict[str, int]] = {}
    seen: dict[str, set] = {}
    for r in lines(tables_dir).itertuples(index=False):
        s = out.setdefault(r.file_name, dict(lines=0, headers=0, blank=0, short=0, long=0,
                                             records=0, repeated=0, unreadable=0))
        s["lines"] += 1
        t = strip_cr(r.line)
        if t == SNAPSHOT_HEADER:
            s["headers"] += 1
            continue
        if is_blank(t):
            s["blank"] += 1
            continue
        f = fields(t)
        if len(f) < 58:
            s["short"] += 1
        elif len(f) > 58:
            s["long"] += 1
        else:
            s["records"] += 1
            texts = seen.setdefault(r.file_name, set())
            if t in texts:
                s["repeated"] += 1
            texts.add(t)
            for p in NUMERIC_POSITIONS:
                v = f[p].strip()
                if v and v.lower() != "nan" and not DECIMAL.match(v):
                    s["unreadable"] += 1
    return out


__all__ = ["SNAPSHOT_NAMES"]

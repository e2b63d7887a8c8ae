from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import SparkSession

from sieveworks.functions.murmur import chain_of


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = (SparkSession.builder.master("local[4]")
         .appName("sieveworks-tests")
         .config("spark.sql.shuffle.partitions", "4")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sieveworks-ckpt-"))
    yield s


@pytest.fixture()
def scratch():
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="sieveworks-test-")


# ---------------------------------------------------------------- a brute-force model

def half_up(x: float) -> int:
    return int(Decimal(x).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def model_size(n: int, p: float) -> tuple[int, int]:
    if n == 0:
        return 1, 1
    m = max(1, half_up((-n * math.log(p)) / (math.log(2) ** 2)))
    k = max(1, half_up(m * math.log(2) / n))
    return m, k


def model_positions(key: str, family: str, m: int, k: int) -> list[int]:
    if family == "md5":
        import hashlib
        h = hashlib.md5(key.encode("utf-8")).hexdigest()
        a, b = int(h[:12], 16), int(h[12:24], 16)
        return [(a + i * b) % m for i in range(k)]
    chain = chain_of(key, family, k)
    if family == "murmur3":
        return [h % m for h in chain]
    return [abs(h) % m for h in chain]


def model_bank(rows, p: float, family: str, domain=None):
    """rows: (key, cls) pairs -> {cls: (n, m, k, set of bits)}."""
    counts = Counter(c for _, c in rows)
    classes = list(domain) if domain is not None else sorted(counts)
    bank = {}
    for c in classes:
        m, k = model_size(counts.get(c, 0), p)
        bank[c] = (counts.get(c, 0), m, k, set())
    for key, c in rows:
        if c in bank:
            _, m, k, bits = bank[c]
            bits.update(model_positions(key, family, m, k))
    return bank


def model_accepts(bank_entry, key, family) -> bool:
    _, m, k, bits = bank_entry
    return all(b in bits for b in model_positions(key, family, m, k))


def model_report(rows, p: float, family: str, domain=None):
    bank = model_bank(rows, p, family, domain)
    total = len(rows)
    out = {}
    for c, entry in bank.items():
        fp = sum(1 for key, rc in rows if rc != c and model_accepts(entry, key, family))
        n = entry[0]
        out[c] = (n, entry[1], entry[2], fp, fp / (total - n) if total - n else None)
    return out


def words_to_bits(rows) -> dict:
    """{cls: set of bits} from (cls, word_idx, word) rows."""
    out: dict = {}
    for c, w, word in rows:
        u = word & 0xFFFFFFFFFFFFFFFF
        for b in range(64):
            if u >> b & 1:
                out.setdefault(c, set()).add(w * 64 + b)
    return out

"""Files written byte for byte, deliveries compared with each other, and published filters, against direct models.

The export files are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest

from conftest import model_bank
from sieveworks.operators.bank import Bank
from sieveworks.operators.evaluate import bank_from_rows
from sieveworks.sources.filter_files import write_filter_files

DAY = datetime(2026, 5, 1, tzinfo=timezone.utc)
FILES = [  # day, name, text
    (0, "a", "﻿title_id\trating\tvotes\r\ntt1\t7.5\t3\r\ntt2\t6.4\r\ntt2\t3.0\r\n\r\ntt4\t9 \t1"),
    (0, "b", 'tt"3\t 5.0 \t"\rtt5\t2\x85\rtt6\t1e1\rtt7\t7,5\r'),
    (1, "a", "tt2\t3.2\ntt2\t6\ntt1\t7.49\ntt8\t1\ntt 8\t1"),
    (1, "b", ""),
    (3, "a", "tt1\t7\ntt1\t7\n﻿tt9\t4\n"),
]


def _class(rating):
    text = rating.strip("".join(map(chr, range(33))))
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    cls = int(Decimal(text).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return cls if 1 <= cls <= 10 else None


def _model_classes():
    found = {day: {} for day in (0, 1, 2, 3)}   # nothing came on day 2 but an empty file
    for day, _, text in FILES:
        for line in re.split("\r\n|\r|\n", text.removeprefix("﻿")):
            key, _, rest = line.partition("\t")
            cls = _class(rest.split("\t")[0]) if rest else None
            if cls:
                found[day].setdefault(key, set()).add(cls)
    return found


def test_published_files_have_the_stated_layout(spark, scratch):
    rows = [(f"tt{i}", 1 + i % 3) for i in range(500)]
    bank, _, _ = bank_from_rows(spark.createDataFrame(rows, "key string, cls int"), 0.4, "murmur2", range(1, 5))
    got = {r.cls: (r.bytes, r.md5) for r in write_filter_files(bank, scratch + "/filter-").collect()}
    for cls, (_, m, k, bits) in model_bank(rows, 0.4, "murmur2", range(1, 5)).items():
        words = [0] * (max(bits, default=-1) // 64 + 1)
        for b in bits:
            words[b // 64] |= 1 << b % 64
        data = struct.pack(f">3i{len(words)}Q", m, k, len(words), *words)
        assert open(f"{scratch}/filter-{cls}", "rb").read() == data
        assert got[cls] == (len(data), hashlib.md5(data).hexdigest())
    assert sorted(os.listdir(scratch)) == [f"filter-{c}" for c in range(1, 5)]
    assert write_filter_files(Bank(bank.params.where("cls = 2"), bank.words), scratch + "/filter-").count() == 1

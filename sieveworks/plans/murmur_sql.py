"""DuckDB reference SQL for the two Murmur chains and the false-positive report built on them.

The chain is written with 64-bit unsigned arithmetic masked to 32 bits over
the key's UTF-8 bytes (read from their hex form), one recursive step per
chain value; the report follows the same definitions as the Spark jobs.
Statements built here are top-level constants of the job modules and are
compared with the jobs by the test suite.
"""

from __future__ import annotations

# MurmurHash3 x86_32 chain over the keys of a CTE named chain_keys(key):
# yields chain(key, i, h) for i = 1..{K}, h signed 32-bit.
MURMUR3_CHAIN_CTES = r"""
mm_keys AS (
    SELECT key, hex(encode(key)) AS hx, octet_length(encode(key)) AS len FROM (SELECT DISTINCT key FROM chain_keys)
), mm_raw AS (
    SELECT key, hx, len, len // 4 AS nb,
           list_transform(range(len // 4), lambda j: CAST('0x' || substr(hx, 8 * j + 7, 2) || substr(hx, 8 * j + 5, 2)
                                                          || substr(hx, 8 * j + 3, 2) || substr(hx, 8 * j + 1, 2) AS UBIGINT)) AS b
    FROM mm_keys
), mm_mixed AS (
    SELECT key, len,
           list_transform(list_transform(list_transform(b, lambda x: (x * 3432918353) & 4294967295),
                                         lambda x: ((x << 15) | (x >> 17)) & 4294967295),
                          lambda x: (x * 461845907) & 4294967295) AS k1s,
           (CASE WHEN len % 4 >= 3 THEN CAST('0x' || substr(hx, 8 * nb + 5, 2) AS UBIGINT) << 16 ELSE 0 END)
         | (CASE WHEN len % 4 >= 2 THEN CAST('0x' || substr(hx, 8 * nb + 3, 2) AS UBIGINT) << 8 ELSE 0 END)
         | (CASE WHEN len % 4 >= 1 THEN CAST('0x' || substr(hx, 8 * nb + 1, 2) AS UBIGINT) ELSE 0 END) AS t
    FROM mm_raw
), mm_tail AS (
    SELECT key, len, k1s,
           CASE WHEN t = 0 THEN CAST(0 AS UBIGINT)
                ELSE (((((t * 3432918353) & 4294967295) << 15) | (((t * 3432918353) & 4294967295) >> 17))
                      & 4294967295) * 461845907 & 4294967295 END AS tk
    FROM mm_mixed
), mm_chain(key, i, h) AS (
    SELECT key, 0, CAST(0 AS UBIGINT) FROM mm_tail
    UNION ALL
    SELECT key, i + 1, xor(f4, f4 >> 16) FROM (
        SELECT key, i, (xor(f3, f3 >> 13) * 3266489909) & 4294967295 AS f4 FROM (
            SELECT key, i, (xor(f2, f2 >> 16) * 2246822507) & 4294967295 AS f3 FROM (
                SELECT c.key, c.i,
                       xor(xor(list_reduce(t.k1s, lambda h, k: ((((xor(h, k) << 13) | (xor(h, k) >> 19)) & 4294967295) * 5
                                                              + 3864292196) & 4294967295, c.h), t.tk),
                           CAST(t.len AS UBIGINT)) AS f2
                FROM mm_chain c JOIN mm_tail t USING (key) WHERE c.i < {K})))
), chain AS (
    SELECT key, CAST(i AS INTEGER) AS i,
           CAST(CASE WHEN h >= 2147483648 THEN CAST(h AS BIGINT) - 4294967296 ELSE CAST(h AS BIGINT) END AS BIGINT) AS h
    FROM mm_chain WHERE i >= 1
)
"""


def murmur3_chain(k) -> str:
    """The chain CTEs for k values: an int, or a SQL expression giving the largest k."""
    return MURMUR3_CHAIN_CTES.replace("{K}", str(int(k)) if isinstance(k, int) else str(k))


def _sized(p: float) -> str:
    return f"""
counts AS (
    SELECT c.cls, CAST(count(r.rid) AS BIGINT) AS n FROM classes c LEFT JOIN rows r ON r.cls = c.cls GROUP BY c.cls
), sized_m AS (
    SELECT cls, n, CAST(CASE WHEN n = 0 THEN 1 ELSE greatest(1, round((-n * ln({p!r})) / (ln(2) * ln(2)))) END
                        AS BIGINT) AS m
    FROM counts
), params AS (
    SELECT cls, n, m, CAST(CASE WHEN n = 0 THEN 1 ELSE greatest(1, round(m * ln(2) / n)) END AS INTEGER) AS k
    FROM sized_m
)"""


def _chain(family: str, k) -> str:
    return murmur3_chain(k) if family == "murmur3" else murmur2_chain(k)


def _position(family: str, h: str, m: str) -> str:
    """A chain value's position: floored modulo for murmur3, absolute truncated remainder for murmur2."""
    return f"(({h} % {m}) + {m}) % {m}" if family == "murmur3" else f"abs({h} % {m})"


def bank_ctes(rows_ctes: str, p: float, k_max: int, probe_keys: str | None = None,
              family: str = "murmur3") -> str:
    """CTEs after ``rows_ctes`` (which define rows(rid, key, cls) and classes(cls)): params, pos, bits.

    ``probe_keys`` names a CTE of rows_ctes with a ``key`` column of further
    keys to hash, so that they can be probed against the filters.
    """
    extra = f" UNION ALL SELECT key FROM {probe_keys}" if probe_keys else ""
    return f"""WITH RECURSIVE {rows_ctes},
{_sized(p)},
chain_keys AS (SELECT key FROM rows{extra}),
{_chain(family, k_max)},
pos AS (
    SELECT ch.key, ch.i, p.cls AS f_cls, p.k, {_position(family, "ch.h", "p.m")} AS bit
    FROM chain ch JOIN params p ON ch.i <= p.k
), bits AS (
    SELECT DISTINCT r.cls, ps.bit FROM rows r JOIN pos ps ON ps.key = r.key AND ps.f_cls = r.cls
), accepted AS (
    SELECT r.rid, r.key, r.cls, ps.f_cls FROM rows r JOIN pos ps ON ps.key = r.key AND ps.f_cls <> r.cls
    LEFT JOIN bits b ON b.cls = ps.f_cls AND b.bit = ps.bit
    GROUP BY r.rid, r.key, r.cls, ps.f_cls, ps.k HAVING count(b.bit) = ps.k
), fp AS (SELECT f_cls AS cls, count(*) AS fp FROM accepted GROUP BY 1)
"""


def report_sql(rows_ctes: str, p: float = 0.01, k_max: int = 7, cls_name: str = "cls",
               family: str = "murmur3") -> str:
    """cls, n, m, k, false_positives, fp_rate of per-class filters over rows(rid, key, cls)."""
    return bank_ctes(rows_ctes, p, k_max, family=family) + f"""
SELECT p.cls AS {cls_name}, p.n, p.m, p.k, CAST(coalesce(fp.fp, 0) AS BIGINT) AS false_positives,
       CASE WHEN (SELECT sum(n) FROM counts) - p.n = 0 THEN NULL
            ELSE coalesce(fp.fp, 0) / ((SELECT sum(n) FROM counts) - p.n) END AS fp_rate
FROM params p LEFT JOIN fp USING (cls)
"""


# The delivered bank's set bits: stored words OR-ed per (cls, word_idx).  Bits
# at or past m never meet a position, which is always below m.
DELIVERED_BITS_CTES = """
merged AS (SELECT cls, word_idx, bit_or(word) AS word FROM bank_words GROUP BY cls, word_idx),
bank_bits AS (SELECT mw.cls, mw.word_idx * 64 + b.b AS bit FROM merged mw, range(64) b(b) WHERE (mw.word >> b.b) & 1 = 1)
"""

DELIVERED_K = "(SELECT max(k) FROM bank_params)"


def own_bits_sql(rows_ctes: str, params_sql: str, k, family: str = "murmur3") -> str:
    """Set bits of per-class filters: rows_ctes define rows(key, cls); params_sql selects (cls, m, k)."""
    return f"""WITH RECURSIVE {rows_ctes},
fparams AS ({params_sql}),
chain_keys AS (SELECT key FROM rows),
{_chain(family, k)},
own_bits AS (
    SELECT DISTINCT r.cls, {_position(family, "ch.h", "p.m")} AS bit
    FROM rows r JOIN fparams p ON p.cls = r.cls JOIN chain ch ON ch.key = r.key AND ch.i <= p.k
)
"""


# Words of a set of bits (cls, bit): bit b sets bit b mod 64 of word b div 64.
WORDS_OF_BITS = """
SELECT cls, CAST(bit // 64 AS BIGINT) AS word_idx,
       CAST(sum(CASE WHEN bit % 64 = 63 THEN -9223372036854775808 ELSE CAST(1 AS BIGINT) << CAST(bit % 64 AS INTEGER) END)
            AS BIGINT) AS word
FROM {bits} GROUP BY cls, bit // 64
"""


# Hadoop's MurmurHash chain over chain_keys(key): chain(key, i, h), i = 1..{K}.
# Multiplier 0x5bd1e995 (1540483477), r = 24, h = seed xor length; 1 to 3 tail
# bytes sign-extended, the last at shift 0, the next-to-last at 8, the third-last at 16.
MURMUR2_CHAIN_CTES = r"""
m2_keys AS (
    SELECT key, hex(encode(key)) AS hx, octet_length(encode(key)) AS len FROM (SELECT DISTINCT key FROM chain_keys)
), m2_raw AS (
    SELECT key, hx, len,
           list_transform(range(len // 4), lambda j: CAST('0x' || substr(hx, 8 * j + 7, 2) || substr(hx, 8 * j + 5, 2)
                                                          || substr(hx, 8 * j + 3, 2) || substr(hx, 8 * j + 1, 2) AS UBIGINT)) AS b
    FROM m2_keys
), m2_bytes AS (
    SELECT key, len,
           list_transform(list_transform(list_transform(b, lambda x: (x * 1540483477) & 4294967295),
                                         lambda x: xor(x, x >> 24)),
                          lambda x: (x * 1540483477) & 4294967295) AS ks,
           CAST('0x' || CASE WHEN len >= 1 THEN substr(hx, 2 * len - 1, 2) ELSE '00' END AS UBIGINT) AS b1,
           CAST('0x' || CASE WHEN len >= 2 THEN substr(hx, 2 * len - 3, 2) ELSE '00' END AS UBIGINT) AS b2,
           CAST('0x' || CASE WHEN len >= 3 THEN substr(hx, 2 * len - 5, 2) ELSE '00' END AS UBIGINT) AS b3
    FROM m2_raw
), m2_tail AS (
    SELECT key, len, ks, len % 4 AS t,
           xor(xor(CASE WHEN len % 4 >= 1 THEN CASE WHEN b1 >= 128 THEN b1 + 4294967040 ELSE b1 END ELSE 0 END,
                   CASE WHEN len % 4 >= 2 THEN ((CASE WHEN b2 >= 128 THEN b2 + 4294967040 ELSE b2 END) << 8)
                                               & 4294967295 ELSE 0 END),
               CASE WHEN len % 4 >= 3 THEN ((CASE WHEN b3 >= 128 THEN b3 + 4294967040 ELSE b3 END) << 16)
                                           & 4294967295 ELSE 0 END) AS tx
    FROM m2_bytes
), m2_chain(key, i, h) AS (
    SELECT key, 0, CAST(0 AS UBIGINT) FROM m2_tail
    UNION ALL
    SELECT key, i + 1, xor(f2, f2 >> 15) FROM (
        SELECT key, i, (xor(f1, f1 >> 13) * 1540483477) & 4294967295 AS f2 FROM (
            SELECT key, i, CASE WHEN t > 0 THEN (xor(f0, tx) * 1540483477) & 4294967295 ELSE f0 END AS f1 FROM (
                SELECT c.key, c.i, t.t, t.tx,
                       list_reduce(t.ks, lambda h, k: xor((h * 1540483477) & 4294967295, k),
                                   xor(c.h, CAST(t.len AS UBIGINT))) AS f0
                FROM m2_chain c JOIN m2_tail t USING (key) WHERE c.i < {K})))
), chain AS (
    SELECT key, CAST(i AS INTEGER) AS i,
           CAST(CASE WHEN h >= 2147483648 THEN CAST(h AS BIGINT) - 4294967296 ELSE CAST(h AS BIGINT) END AS BIGINT) AS h
    FROM m2_chain WHERE i >= 1
)
"""


def murmur2_chain(k) -> str:
    """The Hadoop Murmur chain CTEs for k values: an int, or a SQL expression giving the largest k."""
    return MURMUR2_CHAIN_CTES.replace("{K}", str(int(k)) if isinstance(k, int) else str(k))

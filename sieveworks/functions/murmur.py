"""Vectorised Murmur hash chains over Arrow string batches.

A Bloom filter here derives its k bit positions from a *chain* of hashes:
h0 = 0 and h_i = H(key, seed = h_(i-1)).  Two 32-bit families are supported:

* ``murmur3`` -- MurmurHash3 x86_32 of the UTF-8 key, the seed taken as its
  unsigned 32-bit pattern, the result read as a signed int.
* ``murmur2`` -- the MurmurHash2 variant shipped with Hadoop (multiplier
  0x5bd1e995, r = 24, h = seed xor length, 1 to 3 tail bytes sign-extended with
  the last byte at shift 0, the next-to-last at 8 and the third-last at 16).

Spark has no built-in function with these exact definitions (``F.hash`` fixes
the seed at 42 and mixes tail bytes differently), so the chain is computed in
an Arrow UDF with numpy ``uint32`` arithmetic.  The work is vectorised across
the rows of a batch: 4-byte blocks are mixed for all keys at once, and the
sequential part of the hash walks block positions with one numpy step per
position over all keys still that long.  Python never loops over rows.

This module only imports numpy and pyarrow, and is pickled by value so that
Python workers need not be able to import the package.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa

_M3_C1 = np.uint32(0xCC9E2D51)
_M3_C2 = np.uint32(0x1B873593)
_M3_N = np.uint32(0xE6546B64)
_M3_F1 = np.uint32(0x85EBCA6B)
_M3_F2 = np.uint32(0xC2B2AE35)
_M2_M = np.uint32(0x5BD1E995)

FAMILIES = ("murmur3", "murmur2")


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint32(r)) | (x >> np.uint32(32 - r))


class _Layout:
    """UTF-8 bytes of a batch of keys, arranged for block-wise hashing.

    Keys are ordered by block count, longest first, so that the keys still
    having a block at position j are a prefix of that order.  Mixed block
    values are stored position-major: all first blocks, then all second
    blocks, and so on, so each step of the sequential hash reads one slice.
    """

    def __init__(self, arr: pa.Array):
        arr = arr.cast(pa.large_binary())
        n = len(arr)
        self.n = n
        self.valid = np.ones(n, dtype=bool) if arr.null_count == 0 else \
            np.asarray(arr.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
        bufs = arr.buffers()
        offsets = np.frombuffer(bufs[1], dtype=np.int64, count=n + 1, offset=arr.offset * 8)
        data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
        starts = offsets[:-1]
        lengths = (offsets[1:] - starts).astype(np.int64)
        lengths[~self.valid] = 0
        self.lengths = lengths
        self.len_u32 = lengths.astype(np.uint32)
        nblocks = lengths >> 2
        order = np.argsort(-nblocks, kind="stable")
        self.order = order
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.arange(n, dtype=np.int64)
        maxb = int(nblocks.max()) if n else 0
        self.maxb = maxb
        self.nblocks_sorted = nblocks[order]
        # cnt[j] = number of keys with more than j blocks
        hist = np.bincount(nblocks, minlength=maxb + 1)
        cnt = n - np.cumsum(hist)[:maxb]
        self.cnt = cnt
        self.colstart = np.concatenate(([0], np.cumsum(cnt)))
        total = int(nblocks.sum())
        owner = np.repeat(np.arange(n, dtype=np.int64), nblocks)
        first = np.repeat(np.cumsum(nblocks) - nblocks, nblocks)
        j = np.arange(total, dtype=np.int64) - first
        base = starts[owner] + 4 * j
        self.words = (data[base].astype(np.uint32)
                      | (data[base + 1].astype(np.uint32) << np.uint32(8))
                      | (data[base + 2].astype(np.uint32) << np.uint32(16))
                      | (data[base + 3].astype(np.uint32) << np.uint32(24)))
        self.pos = self.colstart[j] + rank[owner] if total else np.zeros(0, np.int64)
        # tail bytes: t0, t1, t2 are the bytes after the last full block
        tail = lengths & 3
        tstart = starts + 4 * nblocks
        self.tail = tail

        def tail_byte(idx: int) -> np.ndarray:
            out = np.zeros(n, dtype=np.uint8)
            have = tail > idx
            out[have] = data[tstart[have] + idx]
            return out

        self.t = [tail_byte(0), tail_byte(1), tail_byte(2)]

    def position_major(self, mixed: np.ndarray) -> np.ndarray:
        out = np.empty(len(mixed), dtype=np.uint32)
        out[self.pos] = mixed
        return out

    def tail_blocks(self, blocks: np.ndarray, j: int, r: int) -> list[int]:
        """Blocks j, j+1, ... of the key at sorted rank r, as Python ints."""
        nb = int(self.nblocks_sorted[r])
        return blocks[self.colstart[j:nb] + r].tolist()


# Below this many keys still hashing, a numpy step costs more than looping
# over the remaining keys' blocks one by one.
_SCALAR_BELOW = 16
_MASK = 0xFFFFFFFF


def _walk_blocks(lay: _Layout, blocks: np.ndarray, h: np.ndarray, vector_step, scalar_step) -> None:
    """Run the sequential block recurrence over every key, updating ``h`` (sorted order) in place.

    Block positions are walked with one numpy step over all keys still that
    long; when few keys remain (a handful of long texts), each finishes
    with a plain integer loop over its own blocks.
    """
    for j in range(lay.maxb):
        c = int(lay.cnt[j])
        if c < _SCALAR_BELOW:
            for r in range(c):
                hv = int(h[r])
                for b in lay.tail_blocks(blocks, j, r):
                    hv = scalar_step(hv, b)
                h[r] = hv
            return
        s = int(lay.colstart[j])
        h[:c] = vector_step(h[:c], blocks[s:s + c])


def _m3_vector(h, b):
    x = h ^ b
    x = _rotl(x, 13)
    return x * np.uint32(5) + _M3_N


def _m3_scalar(h, b):
    x = h ^ b
    x = ((x << 13) | (x >> 19)) & _MASK
    return (x * 5 + 0xE6546B64) & _MASK


def _m2_vector(h, b):
    return (h * _M2_M) ^ b


def _m2_scalar(h, b):
    return ((h * 0x5BD1E995) & _MASK) ^ b


def _murmur3_chain(lay: _Layout, k: int) -> np.ndarray:
    n = lay.n
    k1 = lay.words * _M3_C1
    k1 = _rotl(k1, 15) * _M3_C2
    blocks = lay.position_major(k1)
    # seed-independent tail mix
    tk = (lay.t[2].astype(np.uint32) << np.uint32(16)) * (lay.tail >= 3)
    tk = tk ^ ((lay.t[1].astype(np.uint32) << np.uint32(8)) * (lay.tail >= 2))
    tk = tk ^ (lay.t[0].astype(np.uint32) * (lay.tail >= 1))
    tk = (_rotl(tk * _M3_C1, 15) * _M3_C2) * (lay.tail > 0)
    tk = tk.astype(np.uint32)
    out = np.empty((n, k), dtype=np.uint32)
    seed = np.zeros(n, dtype=np.uint32)
    for i in range(k):
        h = seed[lay.order].copy()
        _walk_blocks(lay, blocks, h, _m3_vector, _m3_scalar)
        hh = np.empty(n, dtype=np.uint32)
        hh[lay.order] = h
        hh ^= tk
        hh ^= lay.len_u32
        hh ^= hh >> np.uint32(16)
        hh *= _M3_F1
        hh ^= hh >> np.uint32(13)
        hh *= _M3_F2
        hh ^= hh >> np.uint32(16)
        out[:, i] = hh
        seed = hh
    return out


def _murmur2_chain(lay: _Layout, k: int) -> np.ndarray:
    n = lay.n
    kk = lay.words * _M2_M
    kk ^= kk >> np.uint32(24)
    kk *= _M2_M
    blocks = lay.position_major(kk)
    # tail bytes are sign-extended; the last byte goes to shift 0,
    # the next-to-last to shift 8 and the third-last to shift 16
    t = [b.astype(np.int8).astype(np.int32).astype(np.uint32) for b in lay.t]
    tail = lay.tail
    last = np.where(tail == 3, t[2], np.where(tail == 2, t[1], t[0]))
    second = np.where(tail == 3, t[1], t[0])
    third = t[0]
    tx = (last * (tail >= 1)).astype(np.uint32)
    tx ^= ((second << np.uint32(8)) * (tail >= 2)).astype(np.uint32)
    tx ^= ((third << np.uint32(16)) * (tail >= 3)).astype(np.uint32)
    has_tail = tail > 0
    out = np.empty((n, k), dtype=np.uint32)
    seed = np.zeros(n, dtype=np.uint32)
    for i in range(k):
        h0 = seed ^ lay.len_u32
        h = h0[lay.order].copy()
        _walk_blocks(lay, blocks, h, _m2_vector, _m2_scalar)
        hh = np.empty(n, dtype=np.uint32)
        hh[lay.order] = h
        hh = np.where(has_tail, (hh ^ tx) * _M2_M, hh).astype(np.uint32)
        hh ^= hh >> np.uint32(13)
        hh *= _M2_M
        hh ^= hh >> np.uint32(15)
        out[:, i] = hh
        seed = hh
    return out


def chain_values(keys: pa.Array, family: str, k: int) -> pa.Array:
    """First ``k`` chain values of every key, as ``list<int32>`` (null key: null)."""
    if family not in FAMILIES:
        raise ValueError(f"unknown murmur family {family!r}")
    if isinstance(keys, pa.ChunkedArray):
        keys = keys.combine_chunks()
    lay = _Layout(keys)
    with np.errstate(over="ignore"):
        if family == "murmur3":
            vals = _murmur3_chain(lay, k)
        else:
            vals = _murmur2_chain(lay, k)
    flat = pa.array(vals.reshape(-1).view(np.int32))
    offsets = pa.array(np.arange(0, lay.n * k + 1, k, dtype=np.int32))
    mask = None if lay.valid.all() else pa.array(~lay.valid)
    return pa.ListArray.from_arrays(offsets, flat, mask=mask)


def chain_of(key: str, family: str, k: int) -> list[int]:
    """Chain values of one key; a convenience for inspection and tests."""
    return chain_values(pa.array([key], pa.string()), family, k)[0].as_py()


try:
    from pyspark import cloudpickle
except ImportError:
    cloudpickle = None
if cloudpickle is not None:
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

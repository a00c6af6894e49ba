"""A range asymmetric numeral system for arrays of token ids.

Ids are coded in blocks that share one table of frequencies. Each block has its
own coder state, so any block can be decoded alone; the coders of all blocks
take their steps side by side, as array operations.
"""

from __future__ import annotations

import zlib

import numpy as np

TABLE_BITS = 20  # frequencies add up to 2 to this power
LOW = np.uint64(1 << 31)  # a state below this takes in the next word
HALF = np.uint64(32)


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids, and a share of the table for each: one slot, and the
    rest in proportion to the counts."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    rest = (1 << TABLE_BITS) - len(symbols)
    if rest < 0:
        raise ValueError(f"at most {1 << TABLE_BITS} distinct ids can share a table")
    shares = 1 + counts * rest // max(1, len(ids))
    if len(symbols):
        shares[np.argmax(shares)] += (1 << TABLE_BITS) - shares.sum()
    return symbols.astype("<u4"), shares.astype("<u4")


def encode_blocks(ids: np.ndarray, block: int) -> dict[str, np.ndarray]:
    """Encode ids in blocks of ``block`` ids. Beside the table and the words
    there is a checkpoint for each block, from which it can be decoded: its
    state and its first word; and the CRC-32 of its ids."""
    symbols, shares = frequencies(ids)
    n_blocks = -(-len(ids) // block)
    # the last block is filled up with the most frequent id, which costs least
    codes = np.full(n_blocks * block, np.argmax(shares) if len(shares) else 0, np.int32)
    code_of = np.zeros(int(symbols[-1]) + 1 if len(symbols) else 0, np.int32)
    code_of[symbols] = np.arange(len(symbols))
    codes[:len(ids)] = code_of[ids]
    codes = np.ascontiguousarray(codes.reshape(n_blocks, block).T)
    share = shares.astype(np.uint64)
    first = np.cumsum(share) - share
    state = np.full(n_blocks, LOW, np.uint64)
    words, written = np.zeros(codes.shape, "<u4"), np.zeros(codes.shape, bool)
    for step in range(block - 1, -1, -1):
        size = share[codes[step]]
        full = state >= size << np.uint64(63 - TABLE_BITS)
        written[step], words[step] = full, state & np.uint64(0xFFFFFFFF)
        state = np.where(full, state >> HALF, state)
        whole = state // size
        state = (whole << np.uint64(TABLE_BITS)) + (state - whole * size) + first[codes[step]]
    ids = np.ascontiguousarray(ids, "<u4")
    return {
        "symbols": symbols, "shares": shares, "states": state.astype("<u8"),
        "starts": (np.cumsum(written.sum(0)) - written.sum(0)).astype("<u4"), "words": words.T[written.T],
        "checksums": np.array([zlib.crc32(ids[at:at + block]) for at in range(0, len(ids), block)], "<u4"),
    }


def decode_blocks(coded: dict[str, np.ndarray], block: int, size: int) -> np.ndarray:
    """The ``size`` ids that were encoded; raises ValueError if a block's
    checksum differs."""
    share = coded["shares"].astype(np.uint64)
    first = np.cumsum(share) - share
    code_at = np.repeat(np.arange(len(share), dtype=np.int32), coded["shares"])
    state, at = coded["states"].astype(np.uint64), coded["starts"].astype(np.int64)
    words = np.append(coded["words"], [0]).astype(np.uint64)
    codes = np.empty((block, len(state)), np.int32)
    for step in range(block):
        slot = state & np.uint64((1 << TABLE_BITS) - 1)
        codes[step] = code = code_at[slot]
        state = share[code] * (state >> np.uint64(TABLE_BITS)) + slot - first[code]
        empty = state < LOW
        state = np.where(empty, (state << HALF) | words[np.minimum(at, len(words) - 1)], state)
        at += empty
    ids = coded["symbols"][codes.T.ravel()[:size]].astype("<u4")
    for n, start in enumerate(range(0, size, block)):
        if zlib.crc32(ids[start:start + block]) != coded["checksums"][n]:
            raise ValueError(f"block {n} is damaged")
    return ids

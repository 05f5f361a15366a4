"""An adaptive context-mixing range coder for one block of token ids.

The probability of an id is a weighted sum of three predictions: its frequency so far (order 0), the id
predicted from the previous id (order 1), and the id predicted from the previous two (order 2). The weights
are learned from the hit rate of predictions with the same confidence. The model is reset for each block.

To vectorize with NumPy, a block is split into *lanes* that advance in lockstep. They share the model, each
has its own 64-bit coder, and their 32-bit words are interleaved in the order the decoder reads them.
All arithmetic is on integers, so decoding is deterministic across platforms.
"""

import struct
import zlib

import numpy as np

ID_LIMIT = 1 << 19

# Magic, number of ids, alphabet size, CRC-32 of the ids. The block ends with a CRC-32 of all preceding bytes.
_HEADER = "<4sQII"
_MAGIC = b"SMT1"
_MAX_LANES = 8192
_MIN_STEPS = 256

_FREQUENCY_BITS = 20
_WEIGHT_BITS = 8
_TOTAL_BITS = np.uint64(_FREQUENCY_BITS + _WEIGHT_BITS)
_WORD_BITS = np.uint64(32)
_WORD_MASK = np.uint64(0xFFFFFFFF)
_FULL_RANGE = np.iinfo(np.uint64).max

_PAIR_SLOT_BITS = 17
_CONFIDENCE_BITS = 4
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_REWARD = 4
_MIXER_CONTEXTS = 2 << 2 * _CONFIDENCE_BITS


class CorruptBlockError(ValueError):
    pass


class _Mixer:
    """Adaptive model state for a block, and the mixed distribution of each lane's next id."""

    def __init__(self, alphabet_size: int, lanes: int) -> None:
        self._alphabet = alphabet_size
        # Each slot packs a predicted id (high bits) and its confidence (low bits).
        # Hashed order-2 slots come first, followed by one order-1 slot per id.
        self._slots = np.zeros((1 << _PAIR_SLOT_BITS) + alphabet_size, np.int32)
        self._slot = np.zeros((2, lanes), np.intp)
        self._previous = np.zeros(lanes, np.int32)
        self._counts = np.zeros(alphabet_size, np.int64)
        self._outcomes = np.zeros((_MIXER_CONTEXTS, 2, 2), np.int64)
        self._recent_ids, self._recent_outcomes = [], []
        self._steps = 0
        self._rebuild_tables()
        self._predict(self._previous)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each id's cumulative frequency interval."""
        mass_below = self._mass * (self._guess < ids)
        mass_at = self._mass * (self._guess == ids)
        index = ids.astype(np.intp)
        start = self._scale * self._begins.take(index) + mass_below[0] + mass_below[1]
        width = self._scale * self._frequencies.take(index) + mass_at[0] + mass_at[1]
        return start.astype(np.uint64), width.astype(np.uint64)

    def id_at(self, point: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each point.

        Subtracting the probability mass of the predicted ids reduces this to an order-0 table lookup.
        """
        if self._id_by_frequency is None:
            self._id_by_frequency = np.repeat(
                np.arange(self._alphabet, dtype=np.int32), self._frequencies
            )
        prediction_offset = point - self._scale * self._begins.take(self._guess)
        is_ascending = self._guess[0] <= self._guess[1]
        prediction_offset[0] -= self._mass[1] * ~is_ascending
        prediction_offset[1] -= self._mass[0] * is_ascending
        mass_below = np.minimum(np.maximum(prediction_offset, 0), self._mass)
        return self._id_by_frequency.take(
            (point - mass_below[0] - mass_below[1]) // self._scale
        )

    def learn(self, ids: np.ndarray) -> None:
        """Update the model with the observed ids.

        A hit raises the prediction's confidence. A miss lowers it, or replaces the prediction if it is already zero.
        """
        confidence = self._entry & _MAX_CONFIDENCE
        is_hit = self._guess == ids
        entry = (
            self._entry
            - 1
            + is_hit * np.minimum(_REWARD + 1, _MAX_CONFIDENCE + 1 - confidence)
        )
        entry += ((confidence == 0) & ~is_hit) * ((ids << _CONFIDENCE_BITS) - entry)
        self._slots.put(self._slot, entry)
        self._recent_ids.append(ids)
        self._recent_outcomes.append(
            self._situation << 2 | is_hit[0].view(np.uint8) << 1 | is_hit[1]
        )
        self._steps += 1
        if self._steps in (1, 4, 16, 64) or self._steps % _MIN_STEPS == _MIN_STEPS // 2:
            self._counts += np.bincount(
                np.concatenate(self._recent_ids), minlength=self._alphabet
            )
            self._outcomes.flat += np.bincount(
                np.concatenate(self._recent_outcomes), minlength=self._outcomes.size
            )
            self._recent_ids, self._recent_outcomes = [], []
            self._rebuild_tables()
        self._predict(ids)

    def _predict(self, ids: np.ndarray) -> None:
        hashes = (
            self._previous.view(np.uint32) * np.uint32(0x2545F491) + ids.view(np.uint32)
        ) * np.uint32(0x9E3779B1)
        self._slot[0] = ids + (1 << _PAIR_SLOT_BITS)
        self._slot[1] = hashes >> np.uint32(32 - _PAIR_SLOT_BITS)
        self._previous = ids
        self._entry = self._slots.take(self._slot)
        self._guess, confidence = (
            self._entry >> _CONFIDENCE_BITS,
            self._entry & _MAX_CONFIDENCE,
        )
        predictions_agree = self._guess[0] == self._guess[1]
        self._situation = (
            confidence[0] << _CONFIDENCE_BITS | confidence[1]
        ) << 1 | predictions_agree
        weights = self._weights.take(self._situation, axis=1)
        self._scale = (1 << _WEIGHT_BITS) - weights[0] - weights[1]
        self._mass = weights << _FREQUENCY_BITS

    def _rebuild_tables(self) -> None:
        remaining_mass = (1 << _FREQUENCY_BITS) - self._alphabet
        counts = self._counts if self._steps else self._counts + 1
        self._frequencies = (1 + counts * remaining_mass // counts.sum()).astype(
            np.int32
        )
        self._begins = np.cumsum(self._frequencies, dtype=np.int32) - self._frequencies
        self._id_by_frequency = None
        # When both predictions are correct, count the hit for order 2 only.
        hits = np.stack([self._outcomes[:, 1, 0], self._outcomes[:, :, 1].sum(axis=1)])
        self._weights = (
            (hits << _WEIGHT_BITS) // (self._outcomes.sum(axis=(1, 2)) + 2)
        ).astype(np.int32)


def _shape(count: int) -> tuple[int, int]:
    """Return the number of lanes and steps for a block of ``count`` ids. The last lanes are zero-padded."""
    lanes = min(max(count // _MIN_STEPS, 1), _MAX_LANES)
    return lanes, -(-count // lanes)


def encode_block(ids: np.ndarray) -> bytes:
    alphabet_size = int(ids.max(initial=0)) + 1
    if alphabet_size > ID_LIMIT:
        raise ValueError(f"token ids must be below {ID_LIMIT}")
    lanes, steps = _shape(len(ids))
    ids_by_step = (
        np.pad(ids.astype(np.int32), (0, lanes * steps - len(ids)))
        .reshape(lanes, steps)
        .T.copy()
    )
    mixer = _Mixer(alphabet_size, lanes)
    low = np.zeros(lanes, np.uint64)
    span = np.full(lanes, _FULL_RANGE, np.uint64)
    carry = np.zeros(lanes, bool)
    word_lanes, words, carries = [], [], []
    for step_ids in ids_by_step:
        start, width = mixer.interval(step_ids)
        span >>= _TOTAL_BITS
        start *= span
        low += start
        carry |= low < start
        span *= width
        renorm = np.flatnonzero(span <= _WORD_MASK)
        renorm_low = low[renorm]
        word_lanes.append(renorm)
        words.append(renorm_low >> _WORD_BITS)
        carries.append(carry[renorm])
        low[renorm], span[renorm], carry[renorm] = (
            renorm_low << _WORD_BITS,
            span[renorm] << _WORD_BITS,
            False,
        )
        mixer.learn(step_ids)
    words = np.concatenate([*words, low >> _WORD_BITS, low & _WORD_MASK])
    carries = np.concatenate([*carries, carry, np.zeros(lanes, bool)])
    stream = _interleave(words, carries, word_lanes, lanes)
    block = (
        struct.pack(
            _HEADER, _MAGIC, len(ids), alphabet_size, zlib.crc32(ids.astype("<u4"))
        )
        + stream.tobytes()
    )
    return block + zlib.crc32(block).to_bytes(4, "little")


def _interleave(
    words: np.ndarray, carries: np.ndarray, word_lanes: list[np.ndarray], lanes: int
) -> np.ndarray:
    """Propagate carries within each lane and interleave the words for a decoder that reads two words ahead."""
    state_lanes = [np.arange(lanes)] * 2
    write_order = (
        np.concatenate([*word_lanes, *state_lanes])
        .astype(np.uint16)
        .argsort(kind="stable")
    )
    read_order = (
        np.concatenate([*state_lanes, *word_lanes])
        .astype(np.uint16)
        .argsort(kind="stable")
    )
    words_by_lane = words.astype("<u4")[write_order]
    carry_index = np.flatnonzero(carries[write_order]) - 1
    while len(carry_index):
        words_by_lane[carry_index] += 1
        carry_index = carry_index[words_by_lane[carry_index] == 0] - 1
    stream = np.empty_like(words_by_lane)
    stream[read_order] = words_by_lane
    return stream


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises :class:`CorruptBlockError` if either checksum doesn't match."""
    if not block.startswith(_MAGIC) or zlib.crc32(block[:-4]) != int.from_bytes(
        block[-4:], "little"
    ):
        raise CorruptBlockError("a block of token ids is damaged")
    _, count, alphabet_size, checksum = struct.unpack_from(_HEADER, block)
    lanes, steps = _shape(count)
    stream = np.frombuffer(block[struct.calcsize(_HEADER) : -4], "<u4").astype(
        np.uint64
    )
    mixer = _Mixer(alphabet_size, lanes)
    ids_by_step = np.empty((steps, lanes), np.int32)
    code = stream[:lanes] << _WORD_BITS | stream[lanes : 2 * lanes]
    read_offset = 2 * lanes
    span = np.full(lanes, _FULL_RANGE, np.uint64)
    for step_ids in ids_by_step:
        span >>= _TOTAL_BITS
        step_ids[:] = mixer.id_at((code // span).astype(np.int32))
        start, width = mixer.interval(step_ids)
        code -= start * span
        span *= width
        renorm = np.flatnonzero(span <= _WORD_MASK)
        code[renorm] = (
            code[renorm] << _WORD_BITS | stream[read_offset : read_offset + len(renorm)]
        )
        span[renorm] <<= _WORD_BITS
        read_offset += len(renorm)
        mixer.learn(step_ids)
    ids = ids_by_step.T.ravel()[:count].astype("<u4")
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("a block decodes to other ids than were written")
    return ids

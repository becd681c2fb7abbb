"""Static range asymmetric numeral systems (rANS; Duda 2013), interleaved for vectorized coding with NumPy.

Symbol ``i`` of a block belongs to lane ``i % lanes``. Each lane has a 63-bit state and all share one stream of 32-bit
words (Giesen 2014). A block is split into segments, each with a checkpoint from which decoding can start.

Frame layout (little-endian)::

    header       magic, CRC-32 of the frequency table, symbol count, lane count, segment count, steps per segment
    checkpoints  per segment: offset into the stream, CRC-32 of its symbols, the state of every lane
    stream       32-bit words, in decoding order
"""

import math
import struct
import zlib
from dataclasses import dataclass

import numpy as np

MAGIC = b"QTR1"
HEADER = struct.Struct("<4s5I")
STATE_LOWER_BOUND = 1 << 31
STEPS_PER_SEGMENT = 256


class CorruptBlockError(ValueError):
    """A frame is damaged, or was written with another frequency table."""


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Normalize counts to frequencies that sum to a power of two. Every observed symbol gets at least 1."""
    counts = counts if counts.any() else np.ones(1, np.int64)
    observed = counts > 0
    total = 1 << max(20, int(observed.sum()).bit_length() + 4)
    frequencies = (
        np.floor(counts / counts.sum() * (total - observed.sum())).astype(np.int64)
        + observed
    )
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies


@dataclass(frozen=True)
class Coder:
    """Encodes and decodes independent blocks using a shared frequency table."""

    frequencies: np.ndarray
    starts: np.ndarray
    symbol_at: np.ndarray
    bits: int
    checksum: int

    @classmethod
    def of(cls, frequencies: np.ndarray) -> "Coder":
        """Build a coder from the frequencies returned by :func:`scale_counts`."""
        symbol_at = np.repeat(np.arange(len(frequencies), dtype="<u4"), frequencies)
        starts = np.cumsum(frequencies) - frequencies
        checksum = zlib.crc32(frequencies.astype("<u4"))
        return cls(
            frequencies, starts, symbol_at, len(symbol_at).bit_length() - 1, checksum
        )

    def encode(self, symbols: np.ndarray, max_lanes: int) -> bytes:
        """Encode symbols as one frame. Small blocks use fewer lanes, since each costs eight bytes per checkpoint."""
        size = max(len(symbols), 1)
        lanes = min(max_lanes, math.ceil(size / STEPS_PER_SEGMENT))
        segments = math.ceil(size / (lanes * STEPS_PER_SEGMENT))
        steps = math.ceil(size / (lanes * segments))
        grid = np.full((segments, steps, lanes), self.frequencies.argmax(), "<u4")
        grid.reshape(-1)[: len(symbols)] = symbols
        frequencies = self.frequencies.take(grid)
        starts = self.starts.take(grid)
        if not frequencies.all():
            raise ValueError("a symbol has no frequency in the table")

        checkpoints = np.empty(segments, _checkpoint_dtype(lanes))
        words = np.empty(grid.shape, "<u4")
        emitted = np.empty(grid.shape, bool)
        state = np.full(lanes, STATE_LOWER_BOUND)
        for segment in reversed(range(segments)):
            for step in reversed(range(steps)):
                index = segment, step
                emitted[index] = needs_renorm = (
                    state >> (63 - self.bits) >= frequencies[index]
                )
                words[index] = state
                quotient, remainder = np.divmod(
                    np.where(needs_renorm, state >> 32, state), frequencies[index]
                )
                state = (quotient << self.bits) + remainder + starts[index]
            checkpoints[segment] = 0, zlib.crc32(grid[segment]), state
        lengths = np.count_nonzero(emitted, axis=(1, 2))
        checkpoints["offset"] = np.cumsum(lengths) - lengths
        header = HEADER.pack(MAGIC, self.checksum, len(symbols), lanes, segments, steps)
        return header + checkpoints.tobytes() + words[emitted].tobytes()

    def decode(self, frame: bytes, start: int, stop: int) -> np.ndarray:
        """Return the symbols in ``[start, stop)``. Only their segments are decoded, in lockstep, and verified."""
        checkpoints, stream, steps = self._unpack(frame, stop)
        lanes = checkpoints["states"].shape[1]
        first_segment = start // (steps * lanes)
        checkpoints = checkpoints[first_segment : math.ceil(stop / (steps * lanes))]
        state = checkpoints["states"].reshape(-1)
        cursors = checkpoints["offset"].astype(np.int64)
        grid = np.empty((len(checkpoints), steps, lanes), "<u4")
        segment_bounds = np.arange(len(checkpoints) + 1) * lanes
        for step in range(steps):
            slots = state & ((1 << self.bits) - 1)
            symbols = self.symbol_at.take(slots)
            grid[:, step] = symbols.reshape(-1, lanes)
            state = (
                self.frequencies.take(symbols) * (state >> self.bits)
                + slots
                - self.starts.take(symbols)
            )
            # Renormalize: lanes below the lower bound read their segment's next words from the stream, in lane order.
            renorm_lanes = np.flatnonzero(state < STATE_LOWER_BOUND)
            bounds = np.searchsorted(renorm_lanes, segment_bounds)
            words_read = bounds[1:] - bounds[:-1]
            offsets = np.repeat(cursors - bounds[:-1], words_read) + np.arange(
                len(renorm_lanes)
            )
            state[renorm_lanes] = state[renorm_lanes] << 32 | stream.take(
                offsets, mode="clip"
            )
            cursors += words_read
        if [zlib.crc32(segment) for segment in grid] != checkpoints["crc"].tolist():
            raise CorruptBlockError("the decoded symbols don't match their checksum")
        return grid.reshape(-1)[start - first_segment * steps * lanes :][: stop - start]

    def _unpack(
        self, frame: bytes, min_symbols: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        if len(frame) < HEADER.size or not frame.startswith(MAGIC):
            raise CorruptBlockError("not a frame of token ids")
        _, table_checksum, size, lanes, segments, steps = HEADER.unpack_from(frame)
        if table_checksum != self.checksum:
            raise CorruptBlockError(
                "the frame was written with another frequency table"
            )
        stream_start = HEADER.size + segments * (8 + 8 * lanes)
        has_valid_shape = (
            steps <= STEPS_PER_SEGMENT and max(size, 1) <= lanes * segments * steps
        )
        if (
            min_symbols > size
            or not has_valid_shape
            or stream_start > len(frame)
            or len(frame) % 4
        ):
            raise CorruptBlockError("the frame is cut short or its header is damaged")
        checkpoints = np.frombuffer(
            frame, _checkpoint_dtype(lanes), segments, HEADER.size
        )
        # Pad the stream with one word so that a corrupt frame keeps decoding until checksum verification fails.
        return (
            checkpoints,
            np.append(np.frombuffer(frame, "<u4", offset=stream_start), 0),
            steps,
        )


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype([("offset", "<u4"), ("crc", "<u4"), ("states", "<i8", (lanes,))])

"""Read and write big-endian miniSEED 2 records, using the headers and sample encodings defined in the SEED manual."""

from __future__ import annotations

import datetime
import struct
from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from feedmill.sources.objects import UnreadableObjectError

INT32, FLOAT32, FLOAT64, STEIM2 = 3, 4, 5, 11
RECORD_LENGTHS = [1 << exponent for exponent in range(7, 17)]

_PLAIN_TYPES = {1: ">i2", INT32: ">i4", FLOAT32: ">f4", FLOAT64: ">f8"}
_FIXED_HEADER = ">6sc1x5s2s3s2sHHBBB1xHHhhB2xBiHH"
_BLOCKETTES_START, _DATA_START = 48, 64
_CORRECTION_APPLIED = 2

# Lower sample rates could overflow the timestamps of a record's samples.
_MIN_SAMPLE_RATE = 1e-8

_EPOCH = datetime.datetime(1970, 1, 1)

# A Steim-2 word packs 1 to 7 differences. Indexed by that count: bit width, frame control code, word subcode (dnib).
_STEIM_BITS = np.array([0, 30, 15, 10, 8, 6, 5, 4])
_STEIM_FRAME_CODE = np.array([0, 2, 2, 2, 1, 3, 3, 3])
_STEIM_WORD_CODE = np.array([0, 1, 2, 3, 0, 0, 1, 2])
_STEIM_COUNTS = np.array([[0, 0, 0, 0], [4, 4, 4, 4], [0, 1, 2, 3], [5, 6, 7, 0]])
_CODE_SHIFTS = np.arange(30, -1, -2)


class Record(NamedTuple):
    byte_offset: int
    record_length: int
    encoding: int
    sid: str
    start_micros: int
    sample_rate: float
    sample_count: int
    data: bytes


def read_records(content: bytes) -> Iterator[Record]:
    """Yield consecutive records, raising :class:`UnreadableObjectError` at the first truncated or invalid one."""
    offset = 0
    while offset < len(content):
        try:
            record = _read_record(content, offset)
        except (struct.error, ValueError) as error:
            raise UnreadableObjectError(
                f"{len(content) - offset} bytes are unread: {error}"
            ) from error
        yield record
        offset += record.record_length


def read_samples(records: Sequence[Record]) -> Iterator[np.ndarray]:
    """Yield each record's samples, raising at the first undecodable record. Steim-2 records are unpacked in bulk."""
    unpacked = _unpack_steim(
        [
            record
            for record in records
            if record.encoding == STEIM2 and record.sample_count
        ]
    )
    for record in records:
        try:
            if record.sample_count == 0:
                yield np.zeros(0)
            elif record.sample_rate == 0:
                raise ValueError("it has no sample rate")
            elif record.encoding == STEIM2:
                yield next(unpacked)
            elif record.encoding in _PLAIN_TYPES:
                yield np.frombuffer(
                    record.data, _PLAIN_TYPES[record.encoding], record.sample_count
                ).astype(np.float64)
            else:
                raise ValueError(f"encoding {record.encoding} is not supported")
        except ValueError as error:
            raise UnreadableObjectError(
                f"the record at byte {record.byte_offset} cannot be decoded: {error}"
            ) from error


def write_records(
    sid: str,
    start_micros: int,
    step_micros: int,
    samples: np.ndarray,
    record_length: int,
) -> bytes:
    """Serialize evenly spaced samples as miniSEED records.

    Integers are compressed with Steim-2 if their differences fit in 30 bits. Floats are stored uncompressed.
    """
    network, station, location, channel = (
        code.encode("ascii") for code in sid.split(".")
    )
    codes = station.ljust(5), location.ljust(2), channel.ljust(3), network.ljust(2)
    rate = Fraction(1_000_000, step_micros)
    payload_bytes = record_length - _DATA_START
    factor = rate.numerator
    multiplier = 1 if rate.denominator == 1 else -rate.denominator
    records, samples_written = [], 0
    for record_no, (encoding, count, data) in enumerate(
        _encode(samples, payload_bytes)
    ):
        start = _EPOCH + datetime.timedelta(
            microseconds=start_micros + samples_written * step_micros
        )
        ticks, extra_micros = divmod(start.microsecond, 100)
        time_fields = (
            start.year,
            start.timetuple().tm_yday,
            start.hour,
            start.minute,
            start.second,
            ticks,
        )
        layout = count, factor, multiplier, 0, 2, 0, _DATA_START, _BLOCKETTES_START
        records += [
            struct.pack(
                _FIXED_HEADER,
                b"%06d" % (record_no % 999_999 + 1),
                b"D",
                *codes,
                *time_fields,
                *layout,
            ),
            struct.pack(
                ">HHBBB1x",
                1000,
                _BLOCKETTES_START + 8,
                encoding,
                1,
                record_length.bit_length() - 1,
            ),
            struct.pack(">HH1xb2x", 1001, 0, extra_micros),
            data.ljust(payload_bytes, b"\0"),
        ]
        samples_written += count
    return b"".join(records)


def _read_record(content: bytes, offset: int) -> Record:
    fields = struct.unpack_from(_FIXED_HEADER, content, offset)
    (
        sequence_no,
        quality,
        station,
        location,
        channel,
        network,
        year,
        day,
        hour,
        minute,
        second,
        ticks,
    ) = fields[:12]
    (
        count,
        factor,
        multiplier,
        activity_flags,
        _,
        correction,
        data_start,
        blockette_offset,
    ) = fields[12:]
    is_valid_time = (
        1 <= day <= 366
        and hour < 24
        and minute < 60
        and second <= 60
        and ticks < 10_000
    )
    if (
        sequence_no.strip(b"0123456789 \0")
        or quality not in b"DRQM"
        or not is_valid_time
    ):
        raise ValueError("the header is invalid")
    days = (datetime.datetime(year, 1, 1) - _EPOCH).days + day - 1
    ticks += 0 if activity_flags & _CORRECTION_APPLIED else correction
    start = (((days * 24 + hour) * 60 + minute) * 60 + second) * 1_000_000 + ticks * 100
    rate = (
        (factor if factor >= 0 else -1 / factor)
        * max(multiplier, 1)
        / max(-multiplier, 1)
    )
    encoding = None
    length = None
    previous_offset = _BLOCKETTES_START - 1
    while blockette_offset > previous_offset:
        blockette_type, next_offset = struct.unpack_from(
            ">HH", content, offset + blockette_offset
        )
        if blockette_type == 1000:
            encoding, big_endian, exponent = struct.unpack_from(
                ">BBB", content, offset + blockette_offset + 4
            )
            length = 1 << exponent if big_endian else None
        elif blockette_type == 1001:
            start += struct.unpack_from(">b", content, offset + blockette_offset + 5)[0]
        elif blockette_type == 100:
            (rate,) = struct.unpack_from(">f", content, offset + blockette_offset + 4)
        previous_offset = blockette_offset
        blockette_offset = next_offset
    if rate and not _MIN_SAMPLE_RATE <= rate < np.inf:
        raise ValueError("the sample rate is impossible")
    if length not in RECORD_LENGTHS:
        raise ValueError("the record has no usable blockette 1000")
    if offset + length > len(content):
        raise ValueError("the record is cut short")
    sid = (
        b".".join([network, station, location, channel])
        .replace(b" ", b"")
        .decode("ascii")
    )
    return Record(
        offset,
        length,
        encoding,
        sid,
        start,
        rate,
        count,
        content[offset + data_start : offset + length],
    )


def _encode(
    samples: np.ndarray, payload_bytes: int
) -> Iterator[tuple[int, int, bytes]]:
    if samples.dtype.kind == "i":
        differences = np.diff(samples.astype(np.int64), prepend=samples[0])
        if -(2**29) <= differences.min() and differences.max() < 2**29:
            yield from _pack_steim(samples, differences, payload_bytes)
            return
    encoding = (
        INT32
        if samples.dtype.kind == "i"
        else FLOAT32 if samples.itemsize == 4 else FLOAT64
    )
    encoded = samples.astype(_PLAIN_TYPES[encoding])
    for start in range(0, len(encoded), payload_bytes // encoded.itemsize):
        chunk = encoded[start : start + payload_bytes // encoded.itemsize]
        yield encoding, len(chunk), chunk.tobytes()


def _field_shifts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit width and bit offset of each difference, given the number of differences in each word."""
    bits = np.repeat(_STEIM_BITS[counts], counts)
    return bits, (np.repeat(counts.cumsum(), counts) - 1 - np.arange(len(bits))) * bits


def _unpack_steim(records: Sequence[Record]) -> Iterator[np.ndarray]:
    """Decompress Steim-2 records by unpacking all frames as one matrix and taking a single cumulative sum."""
    data = [record.data[: len(record.data) // 64 * 64] for record in records]
    frames = np.frombuffer(b"".join(data), ">u4").astype(np.int64).reshape(-1, 16)
    counts = _STEIM_COUNTS[frames[:, :1] >> _CODE_SHIFTS & 3, frames >> 30]
    bits, shifts = _field_shifts(counts.ravel())
    prefix_sums = (
        np.repeat(frames.ravel(), counts.ravel()) << 64 - bits - shifts >> 64 - bits
    ).cumsum()
    sample_offsets = np.append(0, counts.sum(axis=1).cumsum()).tolist()
    integration_constants = frames[:, 1:3].astype(np.int32).tolist()
    frame_index = 0
    for record, size in zip(records, map(len, data)):
        start = sample_offsets[frame_index]
        stop = sample_offsets[frame_index] + record.sample_count
        if stop > sample_offsets[frame_index + size // 64]:
            raise ValueError("it holds fewer samples than its header says")
        first_sample, last_sample = integration_constants[frame_index]
        samples = (
            prefix_sums[start:stop] + (first_sample - prefix_sums[start])
        ).astype(np.int32)
        if samples[-1] != last_sample:
            raise ValueError("its last sample fails the integrity check")
        yield samples.astype(np.float64)
        frame_index += size // 64


def _pack_steim(
    samples: np.ndarray, differences: np.ndarray, payload_bytes: int
) -> Iterator[tuple[int, int, bytes]]:
    magnitudes = np.pad(
        np.where(differences < 0, ~differences, differences),
        (0, 6),
        constant_values=2**30,
    )
    max_counts = np.zeros(len(samples), dtype=np.int64)
    max_magnitudes = 0
    for count in range(1, 8):
        max_magnitudes = np.maximum(
            max_magnitudes, magnitudes[count - 1 : count - 1 + len(samples)]
        )
        max_counts[max_magnitudes < 1 << _STEIM_BITS[count] - 1] = count
    starts = []
    position = 0
    strides = max_counts.tolist()
    while position < len(samples):
        starts.append(position)
        position += strides[position]
    counts = max_counts[starts]
    bits, shifts = _field_shifts(counts)
    words = (
        np.add.reduceat((differences & (1 << bits) - 1) << shifts, starts)
        | _STEIM_WORD_CODE[counts] << 30
    )

    # A frame has one control word and 15 data words. A record's first two data words store its first and last samples.
    slots = payload_bytes // 64 * 15
    words_per_record = min(slots - 2, 0xFFFF // 7)
    for first_word in range(0, len(words), words_per_record):
        diffs_per_word = counts[first_word : first_word + words_per_record]
        payload, codes = np.zeros((2, slots), dtype=np.int64)
        payload[:2] = (
            samples[starts[first_word]],
            samples[starts[first_word] + diffs_per_word.sum() - 1],
        )
        payload[2 : 2 + len(diffs_per_word)] = words[
            first_word : first_word + words_per_record
        ]
        codes[2 : 2 + len(diffs_per_word)] = _STEIM_FRAME_CODE[diffs_per_word]
        frames = np.column_stack(
            [
                (codes.reshape(-1, 15) << _CODE_SHIFTS[1:]).sum(axis=1),
                payload.reshape(-1, 15),
            ]
        )
        yield STEIM2, int(diffs_per_word.sum()), frames.astype(">u4").tobytes()

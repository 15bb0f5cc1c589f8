"""Tests and helpers for event windows, chart data and rendered images."""

import struct
import tracemalloc
import zlib
from pathlib import Path

import numpy as np
import pytest

from tests.builders import (
    DOJI_CANDLE,
    QUIET_CANDLE,
    WARM_UP,
    bars,
    day,
    labelled_file_text,
    write_folder,
)
from tests.comparing import assert_same_rows
from wickline.operators.context import (
    TRAILING,
    event_windows_with_averages,
    event_windows,
)
from wickline.operators.rows import aggregate, derive
from wickline.sources.outputs import VersionedOutput
from wickline.sources.partitions import open_table


@pytest.fixture
def folder(tmp_path) -> str:
    candles = [QUIET_CANDLE] * 21 + [DOJI_CANDLE, (103, 104, 98, 99)]
    alpha_csv = labelled_file_text("ALPHA", candles, {21: '["Doji", "SpinningTop"]'})
    quiet_csv = labelled_file_text("QUIET", WARM_UP, {})
    files = {
        "alpha.csv": alpha_csv,
        "old/alpha.txt": alpha_csv,
        "quiet.csv": quiet_csv,
        "note": "hello",
    }
    return write_folder(tmp_path / "in", files)


def decode_png(data: bytes) -> np.ndarray:
    """Validate the PNG structure and return the colour of each pixel as ``#rrggbb``."""
    assert data[:8] == b"\x89PNG\r\n\x1a\n"
    chunks, remaining = {}, data[8:]
    while remaining:
        end = 8 + int.from_bytes(remaining[:4], "big")
        assert zlib.crc32(remaining[4:end]) == int.from_bytes(
            remaining[end : end + 4], "big"
        )
        chunks[remaining[4:8]], remaining = remaining[8:end], remaining[end + 4 :]
    width, height = struct.unpack(">II", chunks[b"IHDR"][:8])
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, width + 1
    )
    assert not scanlines[:, 0].any()
    return np.array(["#" + color for color in chunks[b"PLTE"].hex(" ", 3).split()])[
        scanlines[:, 1:]
    ]


def read_saved_image(spark, output: str, path: str) -> np.ndarray:
    return decode_png(
        Path(
            VersionedOutput(spark, f"{output}/images").current_folder(), path
        ).read_bytes()
    )


def count_column_groups(pixel_mask: np.ndarray) -> int:
    """Count the runs of adjacent columns that contain at least one set pixel."""
    return np.count_nonzero(np.diff(pixel_mask.any(axis=0).astype(int)) == 1)


def test_event_windows_are_clipped_at_both_ends_and_moving_averages_reset(spark):
    history_df = bars(spark, {"A": [QUIET_CANDLE] * 40})
    labelled_df = derive(
        history_df, patterns="IF(row_id IN (2, 20, 37, 39), array('Doji'), array())"
    )
    trailing_counts_df = (
        event_windows(labelled_df, TRAILING).groupBy("event_date").count()
    )
    assert_same_rows(
        trailing_counts_df.collect(),
        [(day(2), 3), (day(20), 21), (day(37), 21), (day(39), 21)],
    )
    windows_df = event_windows_with_averages(labelled_df)
    counts_df = aggregate(
        windows_df,
        ["event_date"],
        bars="count(*)",
        fast="count(sma5)",
        slow="count(sma20)",
    )
    expected = [
        (day(2), 7, 3, 0),
        (day(20), 25, 21, 6),
        (day(37), 23, 19, 4),
        (day(39), 21, 17, 2),
    ]
    assert_same_rows(counts_df.collect(), expected)

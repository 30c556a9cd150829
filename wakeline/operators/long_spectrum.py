"""Distributed FFT for the exact spectrum of tracks that are too long for a single task.

Bluestein's algorithm rewrites a transform of any length n as a circular convolution with a chirp,
of any length of at least 2n - 1. The convolution is laid out on a square grid, where it decomposes
into independent column and row transforms (the four-step FFT). Spark shuffles the grid between
the stages:

1. column bands: multiply by the chirp and apply an FFT to each column;
2. row bands: apply an FFT to each row, multiply by the chirp's FFT and apply the inverse FFT;
3. column bands: apply the inverse FFT to each column and take magnitudes.

A task holds one band: ``MAX_GROUP_ROWS`` cells or one grid line of sqrt(2n) cells, whichever is
larger. A track of a trillion reports has 1.4 million cells per line.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from wakeline.limits import MAX_GROUP_ROWS
from wakeline.operators.skew import (
    GROUP_SIZE,
    POSITION,
    Groups,
    group_min,
    scan_hot_groups,
)


class Band(NamedTuple):
    """Contiguous rows or columns of the ``side`` by ``side`` grid for a track of ``n`` reports."""

    n: int
    side: int
    width: int
    band: int

    @property
    def lines(self) -> np.ndarray:
        """The indices of the rows or columns in the band."""
        return np.arange(
            self.band * self.width, min((self.band + 1) * self.width, self.side)
        )

    @property
    def places(self) -> np.ndarray:
        """The series index of each cell in a column band, by row and column."""
        return np.arange(self.side)[:, None] * self.side + self.lines

    @property
    def twiddles(self) -> np.ndarray:
        """The twiddle factors that combine the column and row FFTs into a single transform."""
        cycles = np.outer(np.arange(self.side), self.lines) / self.side**2
        return np.exp(-2j * np.pi * cycles)[:, :, None]


def compute_long_track_spectra(tracks: Groups, signals: Sequence[str]) -> DataFrame:
    """Return one row per hot track and ``bin``, with a ``{signal}_preq`` magnitude per signal."""
    keys, signals = list(tracks.keys), list(signals)
    band_keys = [*keys, *Band._fields]
    magnitude_cols = [f"{signal}_preq" for signal in signals]

    def fft_columns(key: tuple, reports: pd.DataFrame) -> pd.DataFrame:
        band = Band(*key[len(keys) :])
        indices = band.places
        kernel = chirp(np.minimum(indices, band.side**2 - indices), band.n)[:, :, None]
        values = np.zeros((*indices.shape, len(signals)))
        rows, columns = np.divmod(reports["pos"].to_numpy(), band.side)
        values[rows, columns % band.width] = reports[signals].to_numpy(float)
        # Append the chirp kernel as an extra channel so it is transformed along with the signals.
        cells = np.concatenate([values * kernel.conj(), kernel], axis=2)
        return _split_into_tiles(
            np.fft.fft(cells, axis=0) * band.twiddles, dict(zip(band_keys, key))
        )

    def convolve_rows(key: tuple, tiles: pd.DataFrame) -> pd.DataFrame:
        band = Band(*key[len(keys) :])
        cells = np.fft.fft(_assemble_tiles(tiles, band), axis=0)
        cells = np.fft.ifft(cells[:, :, :-1] * cells[:, :, -1:], axis=0)
        return _split_into_tiles(
            cells * band.twiddles.conj(), dict(zip(band_keys, key))
        )

    def ifft_columns(key: tuple, tiles: pd.DataFrame) -> pd.DataFrame:
        band = Band(*key[len(keys) :])
        indices = band.places
        bins = indices[indices < band.n]
        values = np.abs(np.fft.ifft(_assemble_tiles(tiles, band), axis=0))[
            indices < band.n
        ]
        # Zero the DC bin by multiplication to preserve NaN propagated from a missing value.
        values[bins == 0] *= 0
        return pd.DataFrame(
            dict(zip(keys, key), bin=bins) | dict(zip(magnitude_cols, values.T))
        )

    grid = _place_on_grid(tracks, signals)
    tile_schema = grid.selectExpr(
        *band_keys, "band AS origin", "binary(NULL) AS cells"
    ).schema
    bin_fields = [f"double(NULL) AS {name}" for name in magnitude_cols]
    bin_schema = grid.selectExpr(*keys, "pos AS bin", *bin_fields).schema
    # A band's compute cost is independent of its compressed size, so Spark must not coalesce
    # partitions by size.
    n_partitions = 3 * tracks.n_pieces

    def group_by_band(df: DataFrame) -> GroupedData:
        return df.repartition(n_partitions, *band_keys).groupBy(*band_keys)

    tiles = group_by_band(grid).applyInPandas(fft_columns, tile_schema)
    tiles = group_by_band(tiles).applyInPandas(convolve_rows, tile_schema)
    return group_by_band(tiles).applyInPandas(ifft_columns, bin_schema)


def _place_on_grid(tracks: Groups, signals: Sequence[str]) -> DataFrame:
    """Assign each report a position and band, and shift signals so a constant one becomes zero."""
    min_aggs = {f"{signal}_low": group_min(signal) for signal in signals}
    scanned = scan_hot_groups(
        tracks, ["seq"], {"pos": POSITION, "n": GROUP_SIZE, **min_aggs}
    )
    shifted = [f"double({signal} - {signal}_low) AS {signal}" for signal in signals]
    cells_per_band = MAX_GROUP_ROWS.of(scanned.sparkSession)
    return (
        scanned.selectExpr(
            *tracks.keys, "pos", "n", *shifted, "ceil(sqrt(2 * n)) AS side"
        )
        # Round up to four significant bits: the FFT is fast on sizes with only small prime factors.
        .withColumn("step", F.expr("shiftleft(1L, greatest(int(log2(side)) - 3, 0))"))
        .withColumn("side", F.expr("ceil(side / step) * step"))
        .withColumn("width", F.expr(f"greatest({cells_per_band} div side, 1)"))
        .withColumn("band", F.expr("pos % side div width"))
        .drop("step")
    )


def chirp(indices: np.ndarray, n: int) -> np.ndarray:
    """Compute ``exp(i * pi * indices**2 / n)`` accurately, even if the square overflows 64 bits.

    Full cycles are estimated in floating point and subtracted in wraparound integer arithmetic,
    which keeps the small remainder exact.
    """
    full_cycles = (indices.astype(float) ** 2 / (2 * n)).astype(np.int64)
    remainder = indices * indices - full_cycles * (2 * n)
    return np.exp(1j * np.pi * remainder / n)


def _split_into_tiles(cells: np.ndarray, key: dict) -> pd.DataFrame:
    """Split a band into transposed tiles, one for each band along the other axis."""
    starts = range(0, key["side"], key["width"])
    tiles = [
        cells[start : start + key["width"]].swapaxes(0, 1).tobytes() for start in starts
    ]
    return pd.DataFrame(
        {**key, "band": range(len(tiles)), "origin": key["band"], "cells": tiles}
    )


def _assemble_tiles(tiles: pd.DataFrame, band: Band) -> np.ndarray:
    cells = np.frombuffer(b"".join(tiles.sort_values("origin")["cells"]), complex)
    return cells.reshape(band.side, len(band.lines), -1)

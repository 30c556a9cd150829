"""Frequency spectra of a track's signals.

A track of n reports has n bins: the magnitudes of the unnormalised discrete Fourier transform of
the signal in ``seq`` order, with bin 0 set to 0. Gaps in time are ignored. One missing value makes
the whole spectrum of that signal null.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.arrays import flatten_to_numpy, to_lists
from wakeline.functions.formulas import Formulas, as_columns
from wakeline.functions.statistics import moments
from wakeline.operators.long_spectrum import compute_long_track_spectra
from wakeline.operators.reports import SIGNAL_COLUMNS
from wakeline.operators.skew import Groups, lookup_join
from wakeline.workspace import materialize

# Relative tolerance for matching the peak, since bins k and n - k differ only by rounding error.
PEAK_TOLERANCE = 1e-6


def compute_spectra(
    tracks: Groups, signals: Sequence[str] = SIGNAL_COLUMNS
) -> DataFrame:
    """Return one row per track and ``bin``, with a ``{signal}_preq`` magnitude for each signal."""
    bins = _short_track_spectra(tracks, signals).drop(
        *(f"{signal}_top" for signal in signals)
    )
    if tracks.hot is None:
        return bins
    return bins.unionByName(compute_long_track_spectra(tracks, signals))


def summary_formulas(signal: str) -> Formulas:
    """Build aggregates for a spectrum's bin 0, moments over all bins and lowest peak bin."""
    magnitude = f"{signal}_preq"
    is_peak = f"{magnitude} >= {signal}_top * (1D - {PEAK_TOLERANCE}D)"
    return {
        magnitude: f"min_by({magnitude}, bin)",
        **moments(magnitude, f"{magnitude}_{{}}"),
        f"{magnitude}_argmax": f"min(if({is_peak}, bin, NULL))",
    }


def summarize_spectra(
    tracks: Groups,
    signals: Sequence[str] = SIGNAL_COLUMNS,
    collected: DataFrame | None = None,
) -> DataFrame:
    """Return one row per track with the ``summary_formulas`` of every signal.

    Operators that are passed the same ``Groups.collected`` result share one shuffle.
    """
    formulas: Formulas = {}
    for signal in signals:
        formulas |= summary_formulas(signal)
    aggregates = as_columns(formulas)
    short_spectra = _short_track_spectra(tracks, signals, collected)
    summaries = short_spectra.groupBy(*tracks.keys).agg(*aggregates)
    if tracks.hot is None:
        return summaries
    bins = materialize(compute_long_track_spectra(tracks, signals))
    peaks = as_columns({f"{signal}_top": f"max({signal}_preq)" for signal in signals})
    bins = lookup_join(bins, bins.groupBy(*tracks.keys).agg(*peaks), tracks.keys)
    return summaries.unionByName(bins.groupBy(*tracks.keys).agg(*aggregates))


def _short_track_spectra(
    tracks: Groups, signals: Sequence[str], series: DataFrame | None = None
) -> DataFrame:
    """Compute the bins and peak magnitudes (``{signal}_top``) of tracks that fit in one task."""
    if series is None:
        series = tracks.collected("seq", dict(zip(signals, signals)))
    fft_udf = F.arrow_udf(_fft_magnitudes, "array<double>")
    magnitude_cols = [f"{signal}_preq" for signal in signals]
    spectra = series.select(
        *tracks.keys,
        *(
            fft_udf(f"track.{signal}").alias(name)
            for signal, name in zip(signals, magnitude_cols)
        ),
    )
    peaks = {f"{signal}_top": f"array_max({signal}_preq)" for signal in signals}
    return (
        spectra.select("*", *as_columns(peaks))
        .selectExpr(
            *tracks.keys, *peaks, f"posexplode(arrays_zip({', '.join(magnitude_cols)}))"
        )
        .selectExpr(*tracks.keys, "bigint(pos) AS bin", "col.*", *peaks)
    )


def _fft_magnitudes(series: pa.Array) -> pa.Array:
    """Compute magnitude spectra for a batch of series, with one FFT call per distinct length."""
    values = flatten_to_numpy(series)
    lengths = series.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    magnitudes = np.empty_like(values)
    for length in np.unique(lengths):
        indices = starts[lengths == length, None] + np.arange(length)
        # Subtracting the first value affects only bin 0 and gives exact zeros for constant signals.
        block = values[indices] - values[indices[:, :1]]
        spectrum = np.abs(np.fft.fft(block))
        spectrum[:, 0] = 0
        spectrum[np.isnan(block).any(axis=1)] = np.nan
        magnitudes[indices] = spectrum
    return to_lists(magnitudes, lengths)
